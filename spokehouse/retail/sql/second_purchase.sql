select customer_id, first_name, last_name, order_id, order_date,
    order_amount::double as order_amount
from ${priced_orders} join shop_customers using (customer_id)
where n_lines > 0
qualify row_number() over (partition by customer_id order by order_date, order_id) = 2
