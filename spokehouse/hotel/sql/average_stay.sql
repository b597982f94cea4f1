select arrival_year, arrival_month,
    round(avg(10 * nights) filter (status = 'Not_Canceled')) / 10 as mean_booked_nights,
    round(avg(10 * nights)) / 10 as mean_nights_all
from ${stays}
group by all
order by arrival_year, arrival_month
