select product_id, sum(quantity)::bigint as units,
    sum(quantity::decimal(20, 0) * item_list_price_at_sale)::double as revenue
from shop_order_items
group by all
