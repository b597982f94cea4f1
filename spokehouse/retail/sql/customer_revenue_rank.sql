select customer_id, revenue::double as total_revenue,
    row_number() over (order by revenue, customer_id) as rank_asc,
    row_number() over (order by revenue desc, customer_id) as rank_desc
from ${customer_revenue}
