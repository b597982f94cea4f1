with customer as (select *, true as loaded from ${delivered_customers}),
product as (select *, true as loaded from ${delivered_products}),
orders as (
    select *, customer_id is null or customer_id in (select customer_id from customer) as loaded
    from ${delivered_orders}
), order_items as (
    select (order_id is null or order_id in (select order_id from orders where loaded))
        and (product_id is null or product_id in (select product_id from product)) as loaded
    from ${delivered_items}
), keys (table_name, loaded) as (
    select 'customer', loaded from customer
    union all select 'product', loaded from product
    union all select 'orders', loaded from orders
    union all select 'order_items', loaded from order_items
)
select table_name, n_read, n_invalid, n_read - n_invalid - count(loaded) as n_superseded,
    count(*) filter (not loaded) as n_orphan, count(*) filter (loaded) as n_loaded
from ${feed_line_counts} left join keys using (table_name)
group by table_name, n_read, n_invalid
