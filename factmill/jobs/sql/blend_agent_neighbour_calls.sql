-- uses: collect_calls
select
    call_id,
    agent_id,
    time_call_start,
    lead(time_call_start) over by_agent as time_agent_next_call,
    lag(time_call_start) over by_agent as time_agent_prev_call,
    2::bigint as run_id
from collect_calls
window by_agent as (partition by agent_id order by time_call_start, call_id)
