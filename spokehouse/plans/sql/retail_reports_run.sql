select 'premium_brands' as report_name, count(*) as n_rows from ${premium_brands}
union all select 'daily_online_orders', count(*) from ${daily_online_orders}
union all select 'senior_professionals', count(*) from ${senior_professionals}
union all select 'exclusive_brands', count(*) from ${exclusive_brands}
union all select 'top_online_buyers', count(*) from ${top_online_buyers}
union all select 'lapsed_car_owners', count(*) from ${lapsed_car_owners}
union all select 'top_product_buyers', count(*) from ${top_product_buyers}
union all select 'high_value_customers', count(*) from ${high_value_customers}
union all select 'customers_by_industry', count(*) from ${customers_by_industry}
union all select 'monthly_industry_revenue', count(*) from ${monthly_industry_revenue}
union all select 'brand_online_orders', count(*) from ${brand_online_orders}
union all select 'customer_stats', count(*) from ${customer_stats}
union all select 'revenue_extremes', count(*) from ${revenue_extremes}
union all select 'second_purchase', count(*) from ${second_purchase}
union all select 'max_order_gap', count(*) from ${max_order_gap}
union all select 'top_customers_per_segment', count(*) from ${top_customers_per_segment}
