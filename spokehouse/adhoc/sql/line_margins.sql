with lines as (
    select *, item_list_price_at_sale::decimal(28, 4) - item_standard_cost_at_sale as unit_margin
    from shop_order_items
)
select order_item_id, (quantity * unit_margin)::double as margin,
    100 * unit_margin::double / nullif(item_list_price_at_sale, 0)::double as margin_pct
from lines
