select product_id, product_line, list_price::double as list_price
from shop_products as product
where list_price > (
    select avg(list_price) from shop_products where product_line = product.product_line)
