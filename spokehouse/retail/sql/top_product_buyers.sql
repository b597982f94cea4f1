with dearest as (
    select product_id from shop_products
    where product_line = 'Road'
    qualify row_number() over (order by list_price desc nulls last, product_id) <= 5
)
select customer_id, first_name, last_name
from ${sold_lines} join dearest using (product_id) join shop_customers using (customer_id)
where order_status = 'Approved' and job_industry_category = 'IT'
group by all
having count(distinct product_id) >= 2
