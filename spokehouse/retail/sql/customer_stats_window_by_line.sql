select * from ${customer_stats_by_line}
order by total_revenue desc, order_count desc, customer_id
