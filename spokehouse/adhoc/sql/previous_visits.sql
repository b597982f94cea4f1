select *, lag(order_date) over (partition by customer_id order by order_date) as previous_date
from ${visits}
