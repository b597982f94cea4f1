select product_id, price,
    row_number() over (order by price, product_id) as from_cheapest,
    row_number() over (order by price desc, product_id) as from_dearest
from ${price_list}
