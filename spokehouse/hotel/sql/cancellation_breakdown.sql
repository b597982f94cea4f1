with decided as (
    select *, case when lead_time between 0 and 7 then '0-7'
        when lead_time between 8 and 30 then '8-30'
        when lead_time between 31 and 90 then '31-90'
        when lead_time > 90 then '91+'
        else 'unknown' end as lead_band
    from ${stays}
    where status in ('Canceled', 'Not_Canceled')
)
select ['both', 'segment', 'lead', 'total'][1 + grouping(market_segment, lead_band)] as grouped_by,
    market_segment, lead_band, count(*) as n_bookings,
    count(*) filter (status = 'Canceled') as n_cancelled,
    100 * n_cancelled / n_bookings as cancelled_pct,
    coalesce(sum(stay_revenue) filter (status = 'Canceled'), 0)::double as lost_revenue
from decided
group by cube (market_segment, lead_band)
having count(*) > 0
