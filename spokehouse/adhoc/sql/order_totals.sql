select order_id, coalesce(order_amount, 0)::double as order_amount from ${priced_orders}
