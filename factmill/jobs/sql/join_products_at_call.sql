-- uses: collect_calls, collect_ownership
select
    call_id,
    nullif(count(product_id), 0) as cnt_subscriptions,
    nullif(count(distinct product_id), 0) as cnt_products,
    min(date_start) as date_first_subscribed
from collect_calls c
left join collect_ownership s
    on s.customer_id = c.customer_id
    and time_call_start::date >= date_start
    and time_call_start::date < date_expire
group by call_id
