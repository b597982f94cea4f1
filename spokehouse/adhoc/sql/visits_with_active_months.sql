select *,
    count(distinct date_trunc('month', order_date)) over (partition by customer_id)
        as n_active_months
from ${visits}
