select order_item_id, order_id, product_id, quantity, order_date,
    date_trunc('month', order_date)::date as month_start, order_status, online_order, customer_id,
    job_industry_category, wealth_segment, state, brand, product_line,
    (quantity::decimal(20, 0) * item_list_price_at_sale)::double as revenue,
    (quantity::decimal(20, 0) * item_standard_cost_at_sale)::double as line_cost
from shop_order_items
left join shop_orders using (order_id)
left join shop_customers using (customer_id)
left join shop_products using (product_id)
