-- One row per booking, of any status, and reporting day that its stay covers.
select *
from ${stays} join ${reporting_days}
    on arrival_date <= calendar_dt
    and calendar_dt - date '2017-01-01' < arrival_date - date '2017-01-01' + nights
