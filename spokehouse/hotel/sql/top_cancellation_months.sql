select arrival_month, count(*) as n_bookings, count(*) filter (status = 'Canceled') as n_cancelled,
    round(10000 * n_cancelled / n_bookings) / 100 as cancelled_pct
from hotel_bookings
where arrival_year = 2018 and arrival_month between 1 and 12
group by arrival_month
order by n_cancelled / n_bookings desc, arrival_month
limit 3
