with last_online as (
    select customer_id, max(order_date) as last_day
    from shop_orders
    where online_order and order_status = 'Approved'
    group by customer_id
)
select customer_id, first_name, last_name
from shop_customers left join last_online using (customer_id)
where owns_car and deceased_indicator = 'N' and wealth_segment <> 'Mass Customer'
    and (last_day is null or last_day < date '2017-12-31')
