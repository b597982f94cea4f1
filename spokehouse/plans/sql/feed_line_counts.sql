select table_name, n_read, count(distinct line_id) as n_invalid
from (values
    ('customer', 'customer_feed', (select count(*) from customer_feed)),
    ('product', 'product_feed', (select count(*) from product_feed)),
    ('orders', 'order_feed', (select count(*) from order_feed)),
    ('order_items', 'order_item_feed', (select count(*) from order_item_feed))
) as feeds (table_name, feed_name, n_read)
left join ${feed_rejects} using (feed_name)
group by all
