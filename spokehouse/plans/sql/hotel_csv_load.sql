select * replace (avg_room_price::double as avg_room_price),
    week_nights::bigint + weekend_nights as booked_total_nights
from ${parsed_bookings}
