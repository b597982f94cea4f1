select order_id, case online_order when true then 'online' when false then 'store' end as channel
from shop_orders
