select * from ${price_list}
order by product_line, price desc, product_id
