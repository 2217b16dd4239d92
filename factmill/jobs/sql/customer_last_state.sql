-- uses: collect_calls, collect_outcomes, collect_crm
select
    customer_id,
    call_id as last_call_id,
    time_call_start as time_last_call,
    agent_id as last_agent_id,
    date_outcome as date_last_outcome,
    sum_outcome_amount as last_outcome_amount,
    date_data as date_last_snapshot,
    num_attrib,
    cat_attrib
from (select distinct on (customer_id) * from collect_calls order by time_call_start desc, call_id desc)
full join (select distinct on (customer_id) * from collect_outcomes order by date_outcome desc)
    using (customer_id)
full join (select distinct on (customer_id) * from collect_crm order by date_data desc)
    using (customer_id)
