with amounts as (
    select customer_id, sum(line_amount) as total, max(line_amount) as largest,
        min(line_amount) as smallest, avg(line_amount) as mean
    from ${sold_lines}
    group by customer_id
), orders as (
    select customer_id, count(*) as n_orders from shop_orders group by customer_id
)
select customer_id, first_name, last_name,
    coalesce(total, 0)::double as total_revenue,
    coalesce(largest, 0)::double as max_line,
    coalesce(smallest, 0)::double as min_line,
    coalesce(n_orders, 0) as order_count,
    coalesce(mean, 0)::double as avg_line
from shop_customers left join amounts using (customer_id) left join orders using (customer_id)
order by total_revenue desc, order_count desc, customer_id
