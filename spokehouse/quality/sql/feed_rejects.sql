with judged as (
    select feed_name, line_id, column_name, case
        when column_name in ('dob', 'order_date') then if(
            regexp_full_match(text, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                and try_cast(text as date) >= date '0001-01-01', null, 'bad_date')
        when column_name in ('owns_car', 'online_order') then if(
            lower(text) in ('true', 't', 'yes', 'y', '1', 'false', 'f', 'no', 'n', '0'),
            null, 'bad_boolean')
        when column_name = 'quantity' then if(
            regexp_full_match(text, '[+-]?[0-9]+(\.0+)?') and try_cast(text as int) is not null,
            null, 'bad_number')
        when regexp_matches(column_name, 'price|cost|valuation') then if(
            regexp_full_match(text, '[+-]?[0-9]+(\.[0-9]+)?')
                and abs(try_cast(text as decimal(38, 4))) < 100000000000000, null, 'bad_number')
        when length(text) > case
            when column_name in ('gender', 'deceased_indicator') then 1
            when column_name = 'postcode' then 20
            when column_name = 'order_status' then 50
            when column_name in ('state', 'country') then 100
            else 255 end then 'too_long'
        end as reason, raw_value
    from ${feed_fields}
    where text is not null
), own_keys (feed_name, line_id, column_name, id) as (
    select 'customer_feed', line_id, 'customer_id', customer_id from customer_feed
    union all select 'product_feed', line_id, 'product_id', product_id from product_feed
    union all select 'order_feed', line_id, 'order_id', order_id from order_feed
    union all select 'order_item_feed', line_id, 'order_item_id', order_item_id from order_item_feed
)
select * from judged where reason is not null
union all
select feed_name, line_id, column_name, 'null_key', null from own_keys where id is null
