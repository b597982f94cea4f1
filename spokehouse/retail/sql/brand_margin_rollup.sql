with lines as (
    select *, year(order_date)::int as order_year,
        quantity::decimal(20, 0) * item_standard_cost_at_sale as line_cost
    from ${sold_lines} join shop_products using (product_id)
    where order_status = 'Approved'
)
select (3 - bit_count(grouping(product_line, brand, order_year)))::int as depth,
    product_line, brand, order_year,
    sum(quantity)::bigint as units,
    sum(line_amount)::double as revenue,
    sum(line_cost)::double as total_cost,
    100 * sum(line_amount - line_cost)::double / nullif(sum(line_amount), 0)::double as margin_pct
from lines
where line_amount is not null and line_cost is not null
group by rollup (product_line, brand, order_year)
having count(*) > 0
