select product_line, min(price) as lowest_price, max(price) as highest_price
from ${price_list}
group by all
