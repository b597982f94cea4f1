select * from ${price_list}
where product_id in (select product_id from shop_order_items where quantity < 0)
