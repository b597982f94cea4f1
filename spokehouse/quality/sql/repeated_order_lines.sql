select min(order_item_id) as first_item_id, order_id, product_id, count(*) as n_copies,
    (((count(*) - 1) * quantity)::decimal(20, 0) * item_list_price_at_sale)::double
        as surplus_revenue
from shop_order_items
where order_id is not null
group by order_id, product_id, quantity, item_list_price_at_sale, item_standard_cost_at_sale
having count(*) > 1
