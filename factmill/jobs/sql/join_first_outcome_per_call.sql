-- uses: collect_calls, assigned_outcomes
select
    call_id,
    min(date_outcome) as date_outcome,
    arg_min(sum_outcome_amount, date_outcome) as sum_outcome_amount
from collect_calls
left join assigned_outcomes using (call_id)
group by call_id
