select * from shop_orders where order_date >= date '2017-12-31'
