select booking_id, price::double as avg_room_price,
    round((10000000 * price)::double / nullif(sum(price) over (), 0)::double) / 100000 as price_pct
from (select booking_id, status, avg_room_price::decimal(38, 4) as price from hotel_bookings)
where status = 'Not_Canceled' and price is not null
order by price desc, booking_id
limit 5
