-- The latest valid line of each customer in the feed.
select * exclude (line_id, file_date) from ${valid_customer_lines}
qualify row_number() over (partition by customer_id order by file_date desc, line_id desc) = 1
