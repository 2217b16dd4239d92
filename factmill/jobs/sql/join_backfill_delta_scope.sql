-- uses: collect_calls, collect_outcomes, assigned_outcomes
with first_credits as (
    select call_id, sum(sum_outcome_amount) as first_amount
    from assigned_outcomes
    where month(date_outcome) >= 7
    group by call_id
),
affected_pairs as (
    select call_id, time_call_start, o.*
    from collect_calls c
    join collect_outcomes o on o.customer_id = c.customer_id and date_outcome >= time_call_start::date
    qualify min(month(date_outcome)) over (partition by call_id) < 7
),
second_credits as (
    select call_id, sum(sum_outcome_amount) as second_amount
    from (
        select * from affected_pairs
        qualify row_number() over (
            partition by customer_id, date_outcome
            order by time_call_start::date desc, time_call_start, call_id desc
        ) = 1
    )
    group by call_id
)
select
    call_id,
    coalesce(second_amount, first_amount) as sum_outcome_amount,
    if(second_amount is null, 1, 2)::bigint as run_id
from collect_calls
left join first_credits using (call_id)
left join second_credits using (call_id)
