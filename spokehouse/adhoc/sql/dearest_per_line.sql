select *,
    row_number() over (partition by product_line order by price desc, product_id)::int as price_rank
from ${price_list}
qualify price_rank <= 3
