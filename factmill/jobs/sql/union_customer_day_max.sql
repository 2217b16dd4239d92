-- uses: collect_calls, collect_outcomes, collect_crm
select customer_id, date_day, num_duration_seconds, agent_id, sum_outcome_amount, num_attrib, cat_attrib
from (
    select customer_id, time_call_start::date as date_day, max(columns('num_duration_seconds|agent_id'))
    from collect_calls
    group by 1, 2
)
full join (select *, date_outcome as date_day from collect_outcomes) using (customer_id, date_day)
full join (select *, date_data as date_day from collect_crm) using (customer_id, date_day)
