select room_type, count(*) filter (status = 'Not_Canceled') as n_confirmed,
    count(*) filter (status = 'Canceled') as n_cancelled
from hotel_bookings
group by all
