select line_id, file_date, order_id, customer_id,
    try_cast(order_date as date) as order_date,
    nullif(lower(trim(online_order, ' ')), '') in ('true', 't', 'yes', 'y', '1') as online_order,
    nullif(trim(order_status, ' '), '') as order_status
from order_feed
where line_id not in (select line_id from ${feed_rejects} where feed_name = 'order_feed')
