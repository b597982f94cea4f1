select customer_id, (max(order_date) - min(order_date))::int as lifetime_days
from ${visits}
group by all
