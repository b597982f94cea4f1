select arrival_year, arrival_month, arrival_day, count(booking_id) as n_arrivals,
    round(1000 * n_arrivals / 400) / 10 as load_pct
from hotel_bookings
group by arrival_year, arrival_month, arrival_day
order by arrival_year desc, arrival_month desc, arrival_day desc
