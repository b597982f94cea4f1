with members as (
    select *, count(*) over (partition by product_id) as n from ${product_baskets}
)
select a.product_id as product_a, b.product_id as product_b, count(*) as n_orders,
    n_orders / a.n as confidence_ab,
    n_orders / b.n as confidence_ba,
    n_orders * (select count(distinct order_id) from members) / (a.n * b.n) as lift
from members as a join members as b on a.order_id = b.order_id and a.product_id < b.product_id
group by product_a, product_b, a.n, b.n
having n_orders >= 3
