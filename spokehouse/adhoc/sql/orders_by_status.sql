select order_status, count(*) as n_orders, count(customer_id) as n_named
from shop_orders
group by all
