select order_item_id, order_id, customer_id, line_amount::double as line_amount,
    total_revenue, max_line, min_line, avg_line, order_count
from ${sold_lines} join ${customer_stats_by_line} using (customer_id)
