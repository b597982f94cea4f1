with listed as (select customer_id, true as is_listed from shop_customers where deceased_indicator = 'Y'),
ids (table_name, customer_id) as (
    select 'shop_customers', customer_id from shop_customers
    union all select 'customer_feed', customer_id from customer_feed
    union all select 'shop_orders', customer_id from shop_orders
    union all select 'order_feed', customer_id from order_feed
)
select tables.table_name, count(ids.table_name) as n_before,
    count(is_listed) filter (deletes) as n_deleted,
    count(is_listed) filter (not deletes) as n_detached,
    n_before - n_deleted as n_after,
    n_before - count(customer_id) + n_detached as n_null_customer
from (values
    ('shop_customers', true), ('customer_feed', true), ('shop_orders', false), ('order_feed', false)
) as tables (table_name, deletes)
left join ids on ids.table_name = tables.table_name
left join listed using (customer_id)
group by tables.table_name
