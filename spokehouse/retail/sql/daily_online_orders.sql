select order_date, count(*) as order_count, count(distinct customer_id) as unique_customers
from shop_orders
where online_order and order_status = 'Approved'
    and order_date between date '2017-04-01' and date '2017-04-09'
group by all
order by order_date
