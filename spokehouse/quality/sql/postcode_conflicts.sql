select postcode, count(*) as n_customers, count(distinct state) as n_states,
    count(distinct country) as n_countries, count(distinct property_valuation) as n_valuations,
    min(customer_id) as first_customer_id
from shop_customers
where postcode is not null
group by postcode
having n_states > 1 or n_countries > 1 or n_valuations > 1
