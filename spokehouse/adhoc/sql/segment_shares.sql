select market_segment, sum(stay_revenue)::double as revenue,
    round(10000 * revenue / nullif(sum(sum(stay_revenue)) over (), 0)::double) / 100 as revenue_pct
from ${stays}
where status = 'Not_Canceled'
group by market_segment
