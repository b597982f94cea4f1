select customer_id, first_name, last_name, wealth_segment, revenue::double as total_revenue,
    row_number() over (partition by wealth_segment order by revenue desc, customer_id)::int
        as segment_rank
from ${customer_revenue}
qualify segment_rank <= 5
order by wealth_segment, segment_rank
