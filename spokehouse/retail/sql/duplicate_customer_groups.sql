with recursive accounts as (
    select customer_id, dob,
        nullif(lower(trim(first_name, ' ')), '') as first_name,
        nullif(lower(trim(last_name, ' ')), '') as last_name,
        nullif(lower(trim(address, ' ')), '') as address,
        nullif(lower(trim(postcode, ' ')), '') as postcode
    from shop_customers
), links as (
    select a.customer_id as one, b.customer_id as other
    from accounts as a join accounts as b using (first_name, last_name)
    where a.dob = b.dob or (a.address = b.address and a.postcode = b.postcode)
), reached as (
    select customer_id, customer_id as one from accounts
    union
    select customer_id, other from reached join links using (one)
)
select customer_id, min(one) as person_id, count(*) as n_accounts from reached group by customer_id
