select customer_id from shop_customers
union
select customer_id from customer_feed where customer_id is not null
