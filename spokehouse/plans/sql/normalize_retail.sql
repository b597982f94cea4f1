with homes as (
    select * replace (
        if(regexp_full_match(postcode, '[0-9]{1,18}'), try_cast(postcode as bigint), null)
            as postcode)
    from shop_customers
), place as (
    select postcode, state, country, round(property_valuation)::bigint as property_valuation
    from homes
    qualify customer_id = min(customer_id) over (partition by postcode)
), transactions as (
    select *, round(item_list_price_at_sale, 3) as price,
        round(item_standard_cost_at_sale, 3) as cost
    from ${sold_lines}
)
select order_item_id as transaction_id, customer_id, product_id, order_date as transaction_date,
    online_order, order_status,
    if(abs(price) < 10000000, price::double, null) as list_price,
    if(abs(cost) < 10000000, cost::double, null) as standard_cost,
    postcode, state, country, property_valuation
from transactions
left join (select customer_id, postcode from homes) using (customer_id)
left join place using (postcode)
