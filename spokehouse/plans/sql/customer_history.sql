with observations as (
    select *, null::date as valid_from from shop_customers
    union all by name
    select *, file_date as valid_from from ${valid_customer_lines}
    qualify line_id = max(line_id) over (partition by customer_id, file_date)
), openings as (
    select *, [address, postcode, job_industry_category, wealth_segment] as tracked
    from observations
    qualify tracked is distinct from
        lag(tracked) over (partition by customer_id order by valid_from nulls first)
)
select customer_id, (row_number() over timeline)::int as version_no, valid_from,
    lead(valid_from) over timeline as valid_to,
    address, postcode, job_industry_category, wealth_segment
from openings
window timeline as (partition by customer_id order by valid_from nulls first)
