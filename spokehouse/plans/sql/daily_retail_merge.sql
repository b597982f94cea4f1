with customer as ${delivered_customers},
product as ${delivered_products},
orders as ${delivered_orders},
order_items as ${delivered_items},
known_customers as (select customer_id from customer union select customer_id from shop_customers),
known_products as (select product_id from product union select product_id from shop_products),
known_orders as (
    select order_id from orders where customer_id is null or customer_id in (from known_customers)
    union select order_id from shop_orders
), keys (table_name, accepted, is_new, is_same) as (
    select 'customer', true, stored.customer_id is null, line is not distinct from stored
    from customer as line
    left join shop_customers as stored on line.customer_id = stored.customer_id
    union all
    select 'product', true, stored.product_id is null, line is not distinct from stored
    from product as line left join shop_products as stored on line.product_id = stored.product_id
    union all
    select 'orders', line.customer_id is null or line.customer_id in (from known_customers),
        stored.order_id is null, line is not distinct from stored
    from orders as line left join shop_orders as stored on line.order_id = stored.order_id
    union all
    select 'order_items', (line.order_id is null or line.order_id in (from known_orders))
            and (line.product_id is null or line.product_id in (from known_products)),
        stored.order_item_id is null, line is not distinct from stored
    from order_items as line
    left join shop_order_items as stored on line.order_item_id = stored.order_item_id
), sizes (table_name, n_before) as (
    select 'customer', count(*) from shop_customers
    union all select 'product', count(*) from shop_products
    union all select 'orders', count(*) from shop_orders
    union all select 'order_items', count(*) from shop_order_items
)
select table_name, n_before, n_invalid,
    count(*) filter (not accepted) as n_orphan,
    count(*) filter (accepted and is_new) as n_inserted,
    count(*) filter (accepted and not is_new and not is_same) as n_updated,
    count(*) filter (accepted and is_same) as n_unchanged,
    n_before + n_inserted as n_after
from sizes join ${feed_line_counts} using (table_name) left join keys using (table_name)
group by table_name, n_before, n_invalid
