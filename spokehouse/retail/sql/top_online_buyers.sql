with well_off as (
    select * from shop_customers
    where state is not null
    window same_state as (partition by state)
    qualify property_valuation * count(property_valuation) over same_state
        > sum(property_valuation) over same_state
)
select customer_id, first_name, last_name, count(*) as order_count
from ${sold_lines} join shop_products using (product_id) join well_off using (customer_id)
where deceased_indicator = 'N' and online_order and order_status = 'Approved'
    and brand in ('Giant Bicycles', 'Norco Bicycles', 'Trek Bicycles')
group by all
order by order_count desc, customer_id
limit 10
