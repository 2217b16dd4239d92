-- uses: collect_ownership
select
    product_id,
    date_trunc('month', date_start)::date as month_start,
    date_trunc('month', date_expire)::date as month_expire,
    count(*) as cnt_subscriptions,
    count(distinct customer_id) as cnt_customers
from collect_ownership
group by 1, 2, 3
