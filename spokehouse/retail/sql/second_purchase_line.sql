select customer_id, first_name, last_name, order_id, order_item_id, order_date,
    line_amount::double as line_amount
from ${sold_lines} join shop_customers using (customer_id)
qualify row_number() over (
    partition by customer_id order by order_date, order_id, order_item_id) = 2
