select calendar_dt, room_type, count(*) as n_rooms, coalesce(sum(guests), 0)::bigint as total_guests
from (select distinct * from ${room_nights})
where status = 'Not_Canceled'
group by all
