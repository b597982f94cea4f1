select year(order_date)::int as year, month(order_date)::int as month, order_status,
    count(*) as n_orders
from shop_orders
group by all
