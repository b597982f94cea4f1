with products as (
    select product_id, coalesce(sum(line_amount) filter (order_status = 'Approved'), 0) as amount
    from shop_products left join ${sold_lines} using (product_id)
    group by product_id
), ranked as (
    select product_id, sum(amount) over () as total,
        sum(amount) over (order by amount desc, product_id) as through
    from products
    where amount > 0
)
select product_id, amount::double as revenue,
    100 * amount::double / total::double as share_pct,
    100 * through::double / total::double as cumulative_pct,
    case when 100 * (through - amount) < 80 * total then 'A'
        when 100 * (through - amount) < 95 * total then 'B'
        else 'C' end as abc_class
from products left join ranked using (product_id)
