select shop_customers.*, coalesce(spent, 0) as revenue
from shop_customers left join (
    select customer_id, sum(line_amount) as spent from ${sold_lines} group by customer_id
) using (customer_id)
