with days as (
    select *, 4 * 730 * total_guests > 5 * sum(total_guests) over () as is_peak
    from ${daily_occupancy}
), runs as (
    select *, count(*) filter (not is_peak) over (order by calendar_dt) as calm_days_so_far
    from days
)
select min(calendar_dt) as first_day, max(calendar_dt) as last_day, count(*)::int as n_days,
    max(total_guests) as peak_guests, sum(total_guests)::bigint as guest_nights
from runs
where is_peak
group by calm_days_so_far
