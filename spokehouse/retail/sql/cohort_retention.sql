with orders as (
    select customer_id, order_date,
        date_trunc('month', min(order_date) over (partition by customer_id))::date as cohort_month
    from shop_orders
    where order_status = 'Approved' and customer_id is not null and order_date is not null
), sizes as (
    select cohort_month, count(distinct customer_id) as cohort_size from orders group by all
)
select cohort_month, date_diff('month', cohort_month, order_date)::int as months_since,
    count(distinct customer_id) as n_active, cohort_size, n_active / cohort_size as retention
from orders join sizes using (cohort_month)
group by cohort_month, months_since, cohort_size
