select * replace (
    item_list_price_at_sale::double as item_list_price_at_sale,
    item_standard_cost_at_sale::double as item_standard_cost_at_sale)
from shop_order_items
where quantity not between 1 and 49 or item_list_price_at_sale < item_standard_cost_at_sale
