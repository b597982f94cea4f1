select date_trunc('month', calendar_dt)::date as month_start, room_type,
    count(*) as room_nights,
    coalesce(sum(guests), 0)::bigint as guest_nights,
    coalesce(sum(avg_room_price), 0)::double as room_revenue,
    avg(avg_room_price)::double as avg_daily_rate
from ${room_nights}
where status = 'Not_Canceled'
group by all
