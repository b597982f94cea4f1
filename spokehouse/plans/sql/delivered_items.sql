-- The latest valid line of each order item in the feed.
select * exclude (line_id, file_date) from ${valid_item_lines}
qualify row_number() over (partition by order_item_id order by file_date desc, line_id desc) = 1
