select job_industry_category, count(*) as cust_count
from shop_customers
group by all
order by cust_count desc, job_industry_category
