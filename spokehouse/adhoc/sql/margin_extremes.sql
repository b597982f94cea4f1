select product_id, (list_price::decimal(19, 4) - standard_cost)::double as unit_margin
from shop_products
where unit_margin is not null
qualify row_number() over (order by unit_margin, product_id) <= 3
    or row_number() over (order by unit_margin desc, product_id) <= 3
