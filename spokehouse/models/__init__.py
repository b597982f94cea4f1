"""Models trained on orders and bookings, each evaluated on held-out data."""
