select 'order_feed' as feed_name, line_id, 'customer_id' as column_name, customer_id as missing_id
from order_feed
anti join shop_customers using (customer_id) anti join customer_feed using (customer_id)
where customer_id is not null
union all
select 'order_item_feed', line_id, 'order_id', order_id
from order_item_feed anti join shop_orders using (order_id) anti join order_feed using (order_id)
where order_id is not null
union all
select 'order_item_feed', line_id, 'product_id', product_id
from order_item_feed
anti join shop_products using (product_id) anti join product_feed using (product_id)
where product_id is not null
