with new_orders as ${delivered_orders},
new_items as ${delivered_items},
both_orders as (
    select 'before' as side, * from shop_orders
    union all select 'after', * from shop_orders anti join new_orders using (order_id)
    union all select 'after', * from new_orders
), both_items as (
    select 'before' as side, * from shop_order_items
    union all select 'after', * from shop_order_items anti join new_items using (order_item_id)
    union all select 'after', * from new_items
), months as (
    select date_trunc('month', order_date)::date as month_start,
        count(distinct order_id) filter (side = 'before') as orders_before,
        count(distinct order_id) filter (side = 'after') as orders_after,
        coalesce(sum(quantity * item_list_price_at_sale) filter (side = 'before'), 0) as earlier,
        coalesce(sum(quantity * item_list_price_at_sale) filter (side = 'after'), 0) as later
    from both_orders left join both_items using (side, order_id)
    where order_status = 'Approved' and order_date is not null
    group by all
)
select month_start, orders_before, orders_after,
    earlier::double as revenue_before, later::double as revenue_after,
    orders_before <> orders_after or earlier <> later as changed
from months
