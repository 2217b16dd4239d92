-- uses: collect_ownership
select
    d.product_id,
    date_day,
    count(customer_id) as cnt_subscriptions,
    count(distinct customer_id) as cnt_customers
from (
    select product_id, date '2020-01-01' + unnest(range(366))::int as date_day
    from (select distinct product_id from collect_ownership)
) d
left join collect_ownership s
    on s.product_id = d.product_id and date_start <= date_day and date_day < date_expire
group by 1, 2
