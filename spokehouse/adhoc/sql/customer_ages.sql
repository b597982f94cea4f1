select customer_id, dob, (2018 - year(dob))::int as age from shop_customers
