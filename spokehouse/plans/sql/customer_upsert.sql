with delivered as ${delivered_customers},
merged as (
    select line.*, case when stored.customer_id is null then 'inserted'
        when line is not distinct from stored then 'unchanged'
        else 'updated' end as merge_action
    from delivered as line
    left join shop_customers as stored on line.customer_id = stored.customer_id
    union all
    select *, 'kept' from shop_customers anti join delivered using (customer_id)
)
select * replace (property_valuation::double as property_valuation) from merged
