-- uses: collect_calls, assigned_outcomes
select call_id, max(sum_outcome_amount) as max_outcome_amount, max(lag_days)::int as max_lag_days
from collect_calls
left join assigned_outcomes using (call_id)
group by call_id
