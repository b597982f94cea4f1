with gaps as (
    select customer_id,
        lead(order_date) over (partition by customer_id order by order_date) - order_date as gap
    from shop_orders
    qualify gap is not null
)
select customer_id, first_name, last_name, job_title, max(gap)::int as max_interval_days
from gaps join shop_customers using (customer_id)
group by all
order by max_interval_days desc, customer_id
