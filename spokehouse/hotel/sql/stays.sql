-- Every booking with its nights, guests, revenue and, if it is real, its arrival date.
select *, week_nights::bigint + weekend_nights as nights,
    n_adults::bigint + n_children as guests,
    avg_room_price * nights::decimal(20, 0) as stay_revenue,
    case when arrival_year between 1 and 9999
        then try(make_date(arrival_year, arrival_month, arrival_day)) end as arrival_date
from hotel_bookings
