with hotel_bookings as ${parsed_bookings},
reports (report_name, n_rows, total) as (
    select 'average_stay', count(*), sum(mean_booked_nights) from ${average_stay}
    union all
    select 'top_cancellation_months', count(*), sum(cancelled_pct) from ${top_cancellation_months}
    union all
    select 'average_lead_time', count(*), sum(mean_lead_time_days) from ${average_lead_time}
    union all
    select 'segment_revenue_pivot', count(*), sum(list_sum([revenue_online, revenue_offline,
        revenue_corporate, revenue_groups, revenue_courtesy, revenue_other]))
    from ${segment_revenue_pivot}
    union all
    select 'top_repeat_guests', count(*), sum(revenue_pct) from ${top_repeat_guests}
    union all
    select 'daily_occupancy', count(*), sum(total_guests) from ${daily_occupancy}
    union all
    select 'calendar', count(*), 0 from ${reporting_days}
)
select report_name, n_rows, coalesce(total, 0)::double as control_total from reports
