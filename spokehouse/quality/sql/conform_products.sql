select * replace (list_price::double as list_price, standard_cost::double as standard_cost)
from ${valid_product_lines}
