select customer_id, count(*) as n_orders,
    count(*) filter (order_status = 'Cancelled') as n_cancelled
from shop_orders
where customer_id is not null
group by all
having n_orders >= 4 and n_cancelled / n_orders >= 0.25
