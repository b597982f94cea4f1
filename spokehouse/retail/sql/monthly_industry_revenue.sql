select year(order_date)::int as order_year, month(order_date)::int as order_month,
    job_industry_category, sum(line_amount)::double as total_revenue
from ${sold_lines} join shop_customers using (customer_id)
where order_status = 'Approved'
group by all
order by order_year, order_month, job_industry_category
