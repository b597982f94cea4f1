select line_id, file_date, customer_id,
    nullif(columns(* exclude (line_id, file_date, customer_id)), ''),
    null::varchar as unparsed_line
from customer_feed
