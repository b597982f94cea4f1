select distinct brand, product_line from shop_products
