with distinct_rows as (
    select *, count(*) as n_copies from ${stays} group by all
), dated as (
    select *, try(arrival_date + nights::int) as leaves, try(arrival_date - lead_time) as booked
    from distinct_rows
)
select booking_id, status, n_copies, arrival_date,
    if(year(leaves) between 1 and 9999, leaves, null) as departure_date,
    if(year(booked) between 1 and 9999, booked, null) as booked_on,
    case when booking_id is null then 'null_id'
        when count(*) over (partition by booking_id) > 1 then 'conflicting_id'
        when arrival_date is null then 'bad_date'
        when nights is null or least(week_nights, weekend_nights) < 0 then 'bad_nights'
    end as problem
from dated
