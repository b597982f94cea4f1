select arrival_month, count(booking_id) as n_confirmed,
    round(10000 * n_confirmed / (select count(*) from hotel_bookings)) / 100 as pct_of_all
from hotel_bookings
where arrival_year = 2018 and status = 'Not_Canceled'
group by arrival_month
order by n_confirmed desc, arrival_month
limit 3
