select arrival_year, arrival_month, market_segment,
    round(sum(avg_room_price), 2)::double as total_price
from hotel_bookings
where status = 'Canceled'
group by all
order by arrival_year, arrival_month, market_segment
