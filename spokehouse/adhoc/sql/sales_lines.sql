select order_item_id, order_date, job_industry_category, brand, line_amount::double as revenue
from ${sold_lines} join shop_customers using (customer_id) join shop_products using (product_id)
