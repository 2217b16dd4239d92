-- uses: collect_calls, assigned_outcomes
select call_id, c.customer_id, time_call_start, sum(sum_outcome_amount) as sum_outcome_amount, c.run_id
from collect_calls c
left join assigned_outcomes using (call_id)
group by all
