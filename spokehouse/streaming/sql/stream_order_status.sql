select order_id, customer_id, order_date, online_order, order_status,
    first_value(order_status) over deliveries as first_status,
    first_value(file_date) over deliveries as first_file_date,
    file_date as last_file_date,
    row_number() over deliveries as n_deliveries
from ${valid_order_lines}
window deliveries as (partition by order_id order by file_date, line_id)
qualify n_deliveries = count(*) over (partition by order_id)
