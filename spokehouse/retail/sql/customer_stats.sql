select customer_id, first_name, last_name,
    coalesce(sum(order_amount), 0)::double as total_revenue,
    coalesce(max(order_amount), 0)::double as max_order,
    coalesce(min(order_amount), 0)::double as min_order,
    count(order_id) as order_count,
    coalesce(avg(order_amount), 0)::double as avg_order
from shop_customers left join ${priced_orders} using (customer_id)
group by all
order by total_revenue desc, order_count desc, customer_id
