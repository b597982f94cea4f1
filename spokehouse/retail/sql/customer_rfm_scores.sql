select customer_id, recency_days, order_count, revenue::double as total_revenue,
    (1 + 5 * (rank() over (order by recency_days desc) - 1) // count(*) over ())::int as r_score,
    (1 + 5 * (rank() over (order by order_count) - 1) // count(*) over ())::int as f_score,
    (1 + 5 * (rank() over (order by revenue) - 1) // count(*) over ())::int as m_score
from ${rfm_figures}
