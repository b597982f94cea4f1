with bought as (
    select distinct brand as bought_brand, order_id
    from ${sold_lines} join shop_products using (product_id) join shop_customers using (customer_id)
    where online_order and order_status = 'Approved' and job_industry_category = 'IT'
)
select brand, count(order_id) as online_orders_count
from (select distinct brand from shop_products)
left join bought on brand is not distinct from bought_brand
group by brand
order by online_orders_count desc, brand
