with numbers (place, column_name) as (values
    (2, 'n_adults'), (3, 'n_children'), (4, 'weekend_nights'), (5, 'week_nights'),
    (7, 'car_parking_space'), (9, 'lead_time'), (10, 'arrival_year'), (11, 'arrival_month'),
    (12, 'arrival_day'), (14, 'repeated_guest'), (15, 'previous_cancellations'),
    (16, 'previous_bookings_not_canceled'), (17, 'avg_room_price'), (18, 'special_requests')
), fields as (
    select generate_subscripts(text, 1) as place, unnest(text) as raw_value, unnest(number) as whole
    from ${split_booking_lines}
)
select column_name, raw_value, count(*) as n_bookings
from fields join numbers using (place)
where raw_value is not null
    and if(column_name = 'avg_room_price', try_cast(raw_value as decimal(18, 4)), whole) is null
group by column_name, raw_value
