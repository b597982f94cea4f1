select customer_id, (date '2018-12-31' - max(order_date))::int as recency_days,
    count(*) as order_count, coalesce(sum(order_amount), 0) as revenue
from ${priced_orders}
where order_status = 'Approved' and customer_id is not null and order_date <= date '2018-12-31'
group by customer_id
