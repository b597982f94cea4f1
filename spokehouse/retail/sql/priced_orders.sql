-- Every order with its number of lines and its amount.
select shop_orders.*, coalesce(n_lines, 0) as n_lines, order_amount
from shop_orders left join (
    select order_id, count(*) as n_lines, sum(line_amount) as order_amount
    from ${sold_lines} group by order_id
) using (order_id)
