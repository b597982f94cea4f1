select date_trunc('month', order_date)::date as month, count(distinct customer_id) as n_buyers
from shop_orders
group by all
