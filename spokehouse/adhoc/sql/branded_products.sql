select * from ${price_list} where length(brand) > 0
