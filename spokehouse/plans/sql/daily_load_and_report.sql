with runs as (
    select file_date as run_date from customer_feed
    union select file_date from order_feed
    union select file_date from order_item_feed
), customers as (
    select * from runs join ${valid_customer_lines} on file_date <= run_date
    qualify row_number() over (
        partition by run_date, customer_id order by file_date desc, line_id desc) = 1
), known_orders as (
    select * from runs join ${valid_order_lines} on file_date <= run_date
    qualify row_number() over (
        partition by run_date, order_id order by file_date desc, line_id desc) = 1
), items as (
    select * from runs join ${valid_item_lines} on file_date <= run_date
    qualify row_number() over (
        partition by run_date, order_item_id order by file_date desc, line_id desc) = 1
)
select run_date, job_industry_category, count(distinct order_id) as n_orders,
    sum(quantity * item_list_price_at_sale)::double as total_revenue
from items join known_orders using (run_date, order_id) join customers using (run_date, customer_id)
where order_status = 'Approved'
group by all
