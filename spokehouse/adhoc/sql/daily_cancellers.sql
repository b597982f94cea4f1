select order_date, count(distinct customer_id) filter (order_status = 'Cancelled') as n_cancellers
from shop_orders
group by all
