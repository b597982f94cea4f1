select *, row_number() over (partition by customer_id order by order_date)::int as visit_no
from ${visits}
