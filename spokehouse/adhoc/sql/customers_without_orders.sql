select customer_id, first_name, last_name
from shop_customers anti join shop_orders using (customer_id)
