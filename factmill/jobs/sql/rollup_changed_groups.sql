-- uses: collect_calls
select
    agent_id,
    date_trunc('month', time_call_start)::date as date_month,
    count(*) as cnt_calls,
    count(distinct customer_id) as cnt_customers,
    median(num_duration_seconds)::double as median_seconds,
    if(max(first_loaded) < date '2020-11-15', 1, 2)::bigint as run_id
from collect_calls
join (select call_id, min(loaded_at) as first_loaded from calltable group by call_id) using (call_id)
group by 1, 2
