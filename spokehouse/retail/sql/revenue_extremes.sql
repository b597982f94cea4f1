select customer_id, first_name, last_name, total_revenue
from ${customer_revenue_rank} join shop_customers using (customer_id)
where least(rank_asc, rank_desc) <= 3
order by total_revenue, customer_id
