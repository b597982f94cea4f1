with members (audience, customer_id, calendar_dt) as (
    select 'senior_professionals', customer_id, calendar_dt
    from shop_customers join ${reporting_days} on dob <= calendar_dt - interval 36 year
    where job_industry_category = 'IT' and job_title like 'Senior%'
        or job_industry_category = 'Financial Services' and job_title like 'Lead%'
    union all
    select 'lapsed_car_owners', customer_id, calendar_dt
    from shop_customers as c, ${reporting_days}
    where owns_car and deceased_indicator = 'N' and wealth_segment <> 'Mass Customer'
        and not exists (
            from shop_orders as o
            where o.customer_id = c.customer_id and online_order and order_status = 'Approved'
                and order_date between calendar_dt - interval 1 year and calendar_dt
        )
), spans as (
    select *, calendar_dt
        - (row_number() over (partition by audience, customer_id order by calendar_dt))::int as span
    from members
)
select audience, customer_id, min(calendar_dt) as entered_on,
    nullif(max(calendar_dt), date '2018-12-31') + 1 as left_on
from spans
group by audience, customer_id, span
