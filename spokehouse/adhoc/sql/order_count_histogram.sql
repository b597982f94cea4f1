select n_orders, count(*) as n_customers
from (
    select count(*) as n_orders from shop_orders where customer_id is not null group by customer_id
)
group by all
