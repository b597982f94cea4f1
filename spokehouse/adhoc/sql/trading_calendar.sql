select calendar_dt, count(order_id) as n_orders
from ${reporting_days} left join shop_orders on order_date = calendar_dt
group by all
