select 'stored' as origin, * from shop_orders
union all
select 'feed', * exclude (line_id, file_date) from ${valid_order_lines}
