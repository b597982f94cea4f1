select arrival_year, arrival_month, market_segment,
    round(avg(100 * stay_revenue)) / 100 as revenue
from ${stays}
where status = 'Not_Canceled'
group by all
order by arrival_year, arrival_month, market_segment
