select shop_orders.*, first_name, last_name from shop_orders join shop_customers using (customer_id)
