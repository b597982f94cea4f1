-- Every order line whose order exists, with that order's columns.
select *, quantity::decimal(20, 0) * item_list_price_at_sale as line_amount
from shop_order_items join shop_orders using (order_id)
