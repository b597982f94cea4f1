select * replace (property_valuation::double as property_valuation) from ${valid_customer_lines}
