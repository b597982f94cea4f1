with confirmed as (
    select *, 100 * stay_revenue as cents from ${stays} where status = 'Not_Canceled'
)
select arrival_year, arrival_month,
    round(avg(cents) filter (market_segment = 'Online')) / 100 as revenue_online,
    round(avg(cents) filter (market_segment = 'Offline')) / 100 as revenue_offline,
    round(avg(cents) filter (market_segment = 'Corporate')) / 100 as revenue_corporate,
    round(avg(cents) filter (market_segment = 'Groups')) / 100 as revenue_groups,
    round(avg(cents) filter (market_segment = 'Courtesy')) / 100 as revenue_courtesy,
    round(avg(cents) filter (
        coalesce(market_segment, '') not in ('Online', 'Offline', 'Corporate', 'Groups', 'Courtesy')
    )) / 100 as revenue_other
from confirmed
group by all
order by arrival_year, arrival_month
