select arrival_year, arrival_month, count(*) as n_bookings,
    100 * count(*) / (select count(*) from hotel_bookings) as bookings_pct
from hotel_bookings
group by arrival_year, arrival_month
