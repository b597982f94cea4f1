-- The bookings in the archived CSV lines.
select text[1] as booking_id, number[2] as n_adults, number[3] as n_children,
    number[4] as weekend_nights, number[5] as week_nights, text[6] as meal_plan,
    number[7] as car_parking_space, text[8] as room_type, number[9] as lead_time,
    number[10] as arrival_year, number[11] as arrival_month, number[12] as arrival_day,
    text[13] as market_segment, number[14] as repeated_guest, number[15] as previous_cancellations,
    number[16] as previous_bookings_not_canceled,
    try_cast(text[17] as decimal(18, 4)) as avg_room_price,
    number[18] as special_requests, text[19] as status
from ${split_booking_lines}
