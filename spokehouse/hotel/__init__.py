"""Reports on hotel bookings."""
