-- uses: collect_calls, collect_outcomes, collect_crm, collect_ownership
with months as (
    select
        customer_id,
        date_trunc('month', day)::date as date_month,
        count(seconds) as cnt_calls,
        coalesce(sum(seconds), 0)::bigint as sum_seconds,
        coalesce(sum(amount), 0) as sum_outcome_amount
    from (
        select customer_id, time_call_start::date as day, num_duration_seconds as seconds, null as amount
        from collect_calls
        union all
        select customer_id, date_outcome, null, sum_outcome_amount from collect_outcomes
    )
    group by 1, 2
)
select
    m.*,
    num_attrib,
    cat_attrib,
    (
        select nullif(count(distinct product_id), 0)
        from collect_ownership o
        where o.customer_id = m.customer_id
            and date_start <= last_day(date_month)
            and last_day(date_month) < date_expire
    ) as cnt_products,
    sum(sum_outcome_amount) over so_far as amount_to_date,
    date_diff('month', lag(date_month) over so_far, date_month)::int as months_since_active
from months m
asof left join collect_crm s on s.customer_id = m.customer_id and last_day(date_month) >= date_data
window so_far as (partition by m.customer_id order by date_month)
