with grid as (
    select calendar_dt, unnest([0, 7, 30, 90]) as days_ahead from ${reporting_days}
), booked as (
    select calendar_dt, status, calendar_dt - arrival_date + lead_time as notice
    from ${room_nights}
    where lead_time >= 0 and status in ('Not_Canceled', 'Canceled')
)
select calendar_dt, days_ahead,
    count(*) filter (notice >= days_ahead) as rooms_booked,
    count(*) filter (notice >= days_ahead and status = 'Canceled') as rooms_cancelled
from grid left join booked using (calendar_dt)
group by all
