with units as (
    select brand, sum(quantity) filter (standard_cost > 1500) as expensive_units
    from shop_order_items join shop_products using (product_id)
    group by brand
)
select brand from units where expensive_units >= 1000
