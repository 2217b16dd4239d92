-- uses: collect_calls
select
    call_id,
    customer_id,
    row_number() over history as call_number,
    coalesce(epoch(time_call_start) - lag(epoch(time_call_start)) over history, -1)::bigint
        as seconds_since_previous,
    first_value(agent_id) over history as first_agent_id,
    nth_value(agent_id, 2) over history as second_agent_id,
    last_value(agent_id) over history as last_agent_id
from collect_calls
window history as (
    partition by customer_id
    order by time_call_start, call_id
    rows between unbounded preceding and unbounded following
)
