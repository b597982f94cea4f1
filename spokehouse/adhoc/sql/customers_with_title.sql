select customer_id, first_name, last_name, job_title
from shop_customers
where starts_with(job_title, 'Senior')
