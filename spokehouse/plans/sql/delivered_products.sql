-- The latest valid line of each product in the feed.
select * exclude (line_id, file_date) from ${valid_product_lines}
qualify row_number() over (partition by product_id order by file_date desc, line_id desc) = 1
