select order_id, year(order_date)::int as year, month(order_date)::int as month from shop_orders
