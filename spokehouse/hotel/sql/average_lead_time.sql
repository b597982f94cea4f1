select arrival_year, arrival_month,
    round(avg(100 * lead_time::bigint) filter (status = 'Not_Canceled')) / 100
        as mean_lead_time_days,
    round(avg(100 * lead_time::bigint) filter (status = 'Canceled')) / 100
        as mean_lead_time_cancelled
from hotel_bookings
group by all
order by arrival_year, arrival_month
