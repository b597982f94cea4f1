select customer_id, first_name, last_name, job_title, job_industry_category
from shop_customers
join (values ('IT', 'Senior'), ('Financial Services', 'Lead'))
    as roles (job_industry_category, title) using (job_industry_category)
where starts_with(job_title, title) and dob <= date '1982-12-31'
