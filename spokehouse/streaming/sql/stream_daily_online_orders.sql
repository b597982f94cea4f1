select order_date, count(distinct order_id) as order_count,
    count(distinct customer_id) as unique_customers
from ${valid_order_lines}
where online_order and order_status = 'Approved' and file_date - order_date <= 7
group by order_date
