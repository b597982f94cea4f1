"""Reports on customers, products, orders and order lines."""
