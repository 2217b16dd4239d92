-- uses: assigned_outcomes
with amounts as (
    select distinct customer_id, date_outcome, amount from clean_outcome_rows where year(date_outcome) = 2020
),
withdrawn as (
    select a.customer_id, max(date_outcome) as date_outcome, a.amount
    from outcome_amounts r
    join amounts a
        on a.customer_id = trim(r.customer_id, ' ') and a.amount = -r.amount and date_outcome <= outcome_date
    group by a.customer_id, a.amount, outcome_date
),
remaining as (
    select customer_id, date_outcome, sum(amount) as amount
    from (select * from amounts except select * from withdrawn)
    group by 1, 2
),
credits as (
    select call_id, sum(sum_outcome_amount) as amount_before, sum(amount) as amount_after
    from assigned_outcomes
    left join remaining using (customer_id, date_outcome)
    group by call_id
)
select
    call_id,
    agent_id,
    amount_before,
    amount_after as sum_outcome_amount,
    sum(amount_after) over (partition by agent_id, time_call_start::date) as agent_day_amount
from collect_calls
left join credits using (call_id)
