-- A frequent set grows by one later brand at a time, within the orders that hold it.
with recursive members as (
    select distinct order_id, brand
    from ${product_baskets} join shop_products using (product_id)
    where brand <> ''
), total as (
    select count(distinct order_id) as n from members
), sets as (
    select distinct []::varchar[] as items, order_id from members
    union all
    select list_append(items, brand), order_id
    from sets join members using (order_id)
    where brand > coalesce(items[-1], '')
    qualify count(*) over (partition by items, brand) >= greatest((select n from total) / 200, 5)
)
select array_to_string(items, ' | ') as brands, len(items)::int as n_brands, count(*) as n_orders,
    n_orders / (select n from total) as support
from sets
where len(items) > 0
group by items
