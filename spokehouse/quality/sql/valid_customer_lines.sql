select * replace (
    try_cast(dob as date) as dob,
    lower(owns_car) in ('true', 't', 'yes', 'y', '1') as owns_car,
    try_cast(property_valuation as decimal(18, 4)) as property_valuation)
from (
    select line_id, file_date, customer_id,
        nullif(trim(columns(* exclude (line_id, file_date, customer_id)), ' '), '')
    from customer_feed
)
where line_id not in (select line_id from ${feed_rejects} where feed_name = 'customer_feed')
