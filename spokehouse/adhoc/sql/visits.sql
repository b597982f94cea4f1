-- The days on which each customer ordered.
select customer_id, order_date, count(*) as n_orders
from shop_orders
where customer_id is not null and order_date is not null
group by all
