-- One row per raw field of every feed line, with its trimmed text.
with cells as (
    select 'customer_feed' as feed_name, line_id, file_date, column_name, raw_value
    from customer_feed unpivot include nulls (raw_value for column_name in (
        first_name, last_name, gender, dob, job_title, job_industry_category, wealth_segment,
        deceased_indicator, owns_car, address, postcode, state, country, property_valuation))
    union all
    select 'product_feed', line_id, file_date, column_name, raw_value
    from product_feed unpivot include nulls (raw_value for column_name in (
        brand, product_line, product_class, product_size, list_price, standard_cost))
    union all
    select 'order_feed', line_id, file_date, column_name, raw_value
    from order_feed unpivot include nulls (raw_value for column_name in (
        order_date, online_order, order_status))
    union all
    select 'order_item_feed', line_id, file_date, column_name, raw_value
    from order_item_feed unpivot include nulls (raw_value for column_name in (
        quantity, item_list_price_at_sale, item_standard_cost_at_sale))
)
select *, nullif(trim(raw_value, ' '), '') as text from cells
