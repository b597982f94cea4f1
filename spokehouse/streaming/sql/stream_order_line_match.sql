select item.line_id as item_feed_line_id, o.line_id as order_feed_line_id, order_item_id,
    item.order_id, order_status, (quantity * item_list_price_at_sale)::double as revenue
from ${valid_item_lines} as item
left join ${valid_order_lines} as o
    on item.order_id = o.order_id and abs(item.file_date - o.file_date) <= 3
