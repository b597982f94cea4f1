select * from shop_orders
where order_status = 'Approved' and customer_id is not null and order_date is not null
qualify row_number() over (partition by customer_id order by order_date, order_id) = 10
