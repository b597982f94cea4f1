select customer_id, first_name, last_name, job_industry_category,
    count(*) as order_count, sum(order_amount)::double as total_revenue
from ${priced_orders} join shop_customers using (customer_id)
where job_industry_category in ('IT', 'Health') and order_status = 'Approved' and n_lines > 0
    and order_date between date '2017-01-01' and date '2017-03-01'
group by all
having count(*) >= 3 and sum(order_amount) > 10000
