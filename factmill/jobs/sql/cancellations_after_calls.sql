-- uses: collect_calls, collect_ownership
with cancellations as (
    select distinct customer_id, product_id, date_expire
    from collect_ownership s
    where date_expire > date_start and not exists (
        select 1 from collect_ownership other
        where other.customer_id = s.customer_id
            and other.product_id = s.product_id
            and other.date_start <= s.date_expire
            and other.date_expire > s.date_expire
    )
),
blamed as (
    select call_id as blamed_call
    from cancellations x
    join collect_calls c
        on c.customer_id = x.customer_id and date_expire - time_call_start::date between 0 and 14
    qualify row_number() over (
        partition by x.customer_id, product_id, date_expire order by time_call_start desc, call_id desc
    ) = 1
)
select
    agent_id,
    date_trunc('month', time_call_start)::date as date_month,
    count(distinct call_id) as cnt_calls,
    count(blamed_call) as cnt_cancellations,
    count(distinct blamed_call) as cnt_calls_with_cancellation
from collect_calls
left join blamed on blamed_call = call_id
group by 1, 2
