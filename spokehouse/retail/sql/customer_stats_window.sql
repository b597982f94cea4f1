select * from ${customer_stats}
order by total_revenue desc, order_count desc, customer_id
