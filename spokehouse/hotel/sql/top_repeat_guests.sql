select booking_id, amount::double as stay_revenue,
    round((10000000 * amount)::double / nullif(sum(amount) over (), 0)::double) / 100000
        as revenue_pct
from (select * rename (stay_revenue as amount) from ${stays})
where repeated_guest = 1 and status = 'Not_Canceled' and amount is not null
order by amount desc, booking_id
limit 5
