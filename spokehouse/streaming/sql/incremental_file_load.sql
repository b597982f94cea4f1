select * replace (
    item_list_price_at_sale::double as item_list_price_at_sale,
    item_standard_cost_at_sale::double as item_standard_cost_at_sale)
from ${valid_item_lines}
