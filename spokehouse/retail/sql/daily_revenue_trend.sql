with sold as (
    select product_line, order_date as calendar_dt, sum(line_amount) as amount
    from ${sold_lines} join shop_products using (product_id)
    where order_status = 'Approved'
    group by all
), days as (
    select product_line, date '2017-01-01' + unnest(range(730))::int as day
    from (select distinct product_line from shop_products where product_line is not null)
)
select product_line, day as calendar_dt,
    coalesce(sum(amount) filter (sold.calendar_dt = day), 0)::double as revenue,
    coalesce(sum(amount) filter (day - sold.calendar_dt between 0 and 6), 0)::double / 7
        as revenue_7d_avg,
    coalesce(sum(amount) filter (
        sold.calendar_dt between date_trunc('year', day) and day
    ), 0)::double as revenue_ytd
from days left join sold using (product_line)
group by product_line, day
