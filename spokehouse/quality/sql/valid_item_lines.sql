select * replace (
    try_cast(quantity as int) as quantity,
    try_cast(item_list_price_at_sale as decimal(38, 4)) as item_list_price_at_sale,
    try_cast(item_standard_cost_at_sale as decimal(38, 4)) as item_standard_cost_at_sale)
from order_item_feed
where line_id not in (select line_id from ${feed_rejects} where feed_name = 'order_item_feed')
