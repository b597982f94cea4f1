select calendar_dt,
    coalesce(sum(guests) filter (status = 'Not_Canceled'), 0)::bigint as total_guests,
    round(1000 * total_guests / 400) / 10 as load_pct
from ${reporting_days} left join ${room_nights} using (calendar_dt)
group by calendar_dt
order by calendar_dt desc
