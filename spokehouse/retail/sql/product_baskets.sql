select distinct order_id, product_id
from ${sold_lines}
where order_status = 'Approved' and product_id is not null
