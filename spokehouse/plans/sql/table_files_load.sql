with lines (table_name, key, content, parent_id, product_id, text_length, money) as (
    select 'customer', customer_id, to_json(c), null, null,
        length(concat(first_name, last_name, gender, job_title, job_industry_category,
            wealth_segment, deceased_indicator, address, postcode, state, country)),
        property_valuation
    from (select * exclude (line_id, file_date) from ${valid_customer_lines}) as c
    union all
    select 'product', product_id, to_json(p), null, null,
        length(concat(brand, product_line, product_class, product_size)),
        coalesce(list_price, 0)::decimal(38, 4) + coalesce(standard_cost, 0)
    from (select * exclude (line_id, file_date) from ${valid_product_lines}) as p
    union all
    select 'orders', order_id, to_json(o), customer_id, null, length(order_status), 0
    from (select * exclude (line_id, file_date) from ${valid_order_lines}) as o
    union all
    select 'order_items', order_item_id, to_json(i), order_id, product_id, 0,
        coalesce(item_list_price_at_sale, 0)::decimal(38, 4)
            + coalesce(item_standard_cost_at_sale, 0)
    from (select * exclude (line_id, file_date) from ${valid_item_lines}) as i
), versions as (
    select *, count(*) over (partition by table_name, key) = 1 as agreed
    from (select *, count(*) as n_lines from lines group by all)
), loaded_orders as (
    select key from versions
    where table_name = 'orders' and agreed and (parent_id is null
        or parent_id in (select key from versions where table_name = 'customer' and agreed))
), outcomes as (
    select *, agreed and case table_name
        when 'orders' then key in (from loaded_orders)
        when 'order_items' then (parent_id is null or parent_id in (from loaded_orders))
            and (product_id is null
                or product_id in (select key from versions where table_name = 'product' and agreed))
        else true end as loaded
    from versions
)
select table_name, n_read, n_invalid,
    coalesce(sum(n_lines) filter (not agreed), 0)::bigint as n_conflict,
    coalesce(sum(n_lines - 1) filter (agreed), 0)::bigint as n_repeat,
    count(*) filter (agreed and not loaded) as n_orphan,
    count(*) filter (loaded) as n_loaded,
    coalesce(sum(text_length) filter (loaded), 0)::bigint as text_length,
    coalesce(sum(money) filter (loaded), 0)::double as money_total
from ${feed_line_counts} left join outcomes using (table_name)
group by table_name, n_read, n_invalid
