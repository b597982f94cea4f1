select * from ${price_list} left join ${sales_by_product} using (product_id)
