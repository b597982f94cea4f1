select state, avg(property_valuation)::double as mean_valuation from shop_customers group by all
