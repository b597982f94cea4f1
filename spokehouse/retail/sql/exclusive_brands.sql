select brand
from ${sold_lines} join shop_products using (product_id) join shop_customers using (customer_id)
where length(brand) > 0
group by brand
having count(*) filter (job_industry_category = 'Financial Services') > 0
    and count(*) filter (job_industry_category = 'IT') = 0
