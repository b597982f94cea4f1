with confirmed as materialized (
    select row_number() over () as stay, booking_id, arrival_date, nights,
        coalesce(guests, 0) as n_guests, arrival_date - date '1970-01-01' - lead_time as booked_on
    from ${stays} where status = 'Not_Canceled'
), loads as (
    select *, sum(n_guests) over (partition by night order by booked_on nulls last) as n_in_house
    from confirmed join (select date '2016-01-01' + range::int as night from range(1461))
        on night >= arrival_date and night - arrival_date < nights
)
select booking_id, arrival_date, n_guests, max(n_in_house)::bigint as peak_load,
    (count(*) filter (n_in_house > 400))::int as nights_over,
    min(night) filter (n_in_house > 400) as first_night_over
from loads
group by stay, booking_id, arrival_date, n_guests
