select customer_id
from shop_orders
where order_status = 'Approved' and customer_id is not null
group by customer_id
having bool_or(year(order_date) = 2017) and not bool_or(year(order_date) = 2018)
