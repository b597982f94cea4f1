select order_id, o.customer_id, order_date,
    if(line_id is null, stored.wealth_segment, line.wealth_segment) as wealth_segment,
    if(line_id is null, stored.state, line.state) as state,
    case when line_id is not null then 'feed'
        when stored.customer_id is not null then 'stored'
        else 'none' end as known_from
from ${delivered_orders} as o
left join shop_customers as stored on stored.customer_id = o.customer_id
left join ${valid_customer_lines} as line
    on line.customer_id = o.customer_id and file_date <= order_date
qualify row_number() over (partition by order_id order by file_date desc, line_id desc) = 1
