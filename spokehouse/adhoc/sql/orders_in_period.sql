select * from shop_orders where year(order_date) in (2017, 2018)
