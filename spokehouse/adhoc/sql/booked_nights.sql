select booking_id, week_nights, weekend_nights, nights as total_nights from ${stays}
