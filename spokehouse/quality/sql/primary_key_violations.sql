with contents (table_name, key_value, content) as (
    select 'customer_feed', customer_id::varchar, dense_rank() over (order by line)
    from (select * exclude (line_id, file_date) from customer_feed) as line
    union all
    select 'product_feed', product_id::varchar, dense_rank() over (order by line)
    from (select * exclude (line_id, file_date) from product_feed) as line
    union all
    select 'order_feed', order_id::varchar, dense_rank() over (order by line)
    from (select * exclude (line_id, file_date) from order_feed) as line
    union all
    select 'order_item_feed', order_item_id::varchar, dense_rank() over (order by line)
    from (select * exclude (line_id, file_date) from order_item_feed) as line
    union all
    select 'hotel_bookings', booking_id, dense_rank() over (order by line)
    from hotel_bookings as line
)
select table_name, key_value, count(*) as n_rows, count(distinct content) as n_versions
from contents
group by all
having count(*) > 1 or key_value is null
