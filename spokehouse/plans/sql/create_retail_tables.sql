with filled as (
    select 'customer' as table_name, 'shop_customers' as source, *
    from (unpivot (select count(columns(*)) from shop_customers) on columns(*))
    union all
    select 'product', 'shop_products', *
    from (unpivot (select count(columns(*)) from shop_products) on columns(*))
    union all
    select 'orders', 'shop_orders', *
    from (unpivot (select count(columns(*)) from shop_orders) on columns(*))
    union all
    select 'order_items', 'shop_order_items', *
    from (unpivot (select count(columns(*)) from shop_order_items) on columns(*))
)
select filled.table_name, column_name, ordinal_position::int as column_position,
    max(value) over (partition by source) as n_rows, n_rows - value as n_null
from filled join information_schema.columns as declared
    on declared.table_name = source and column_name = name
