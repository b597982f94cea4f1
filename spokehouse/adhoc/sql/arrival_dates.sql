select booking_id, arrival_date from ${stays}
