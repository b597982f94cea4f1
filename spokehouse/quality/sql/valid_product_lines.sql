select * replace (
    try_cast(list_price as decimal(18, 4)) as list_price,
    try_cast(standard_cost as decimal(18, 4)) as standard_cost)
from (
    select line_id, file_date, product_id,
        nullif(trim(columns(* exclude (line_id, file_date, product_id)), ' '), '')
    from product_feed
)
where line_id not in (select line_id from ${feed_rejects} where feed_name = 'product_feed')
