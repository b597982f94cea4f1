select * from ${order_totals}
order by order_amount desc, order_id
limit 10
