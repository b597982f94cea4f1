select
    case
        when shop_orders.order_id is null then 'no_order'
        when order_status is distinct from 'Approved' then 'not_approved'
        when shop_customers.customer_id is null then 'no_customer'
        else 'reported'
    end as outcome,
    count(*) as n_lines,
    coalesce(sum(quantity::decimal(20, 0) * item_list_price_at_sale), 0)::double as revenue
from shop_order_items
left join shop_orders on shop_order_items.order_id = shop_orders.order_id
left join shop_customers on shop_orders.customer_id = shop_customers.customer_id
group by outcome
