select product_id, brand, product_line, list_price::double as price from shop_products
