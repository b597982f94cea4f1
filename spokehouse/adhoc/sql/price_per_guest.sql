select booking_id,
    round((100 * avg_room_price::decimal(28, 4))::double / nullif(guests, 0)) / 100
        as price_per_guest
from ${stays}
