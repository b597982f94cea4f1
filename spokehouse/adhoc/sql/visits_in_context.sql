select * from ${visits} join (
    select customer_id, sum(n_orders)::bigint as total_orders, max(n_orders) as highest_orders,
        min(n_orders) as lowest_orders, avg(n_orders) as mean_orders
    from ${visits}
    group by all
) using (customer_id)
