select calendar_dt,
    coalesce(sum(car_parking_space) filter (status = 'Not_Canceled'), 0)::bigint as n_spaces
from ${reporting_days} left join ${room_nights} using (calendar_dt)
group by all
