select booking_id, room_type, avg_room_price::double as nightly_rate from hotel_bookings
