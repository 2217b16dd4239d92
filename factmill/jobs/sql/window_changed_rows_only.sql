-- uses: clean_call_rows
with calls as (
    select
        call_id,
        month(time_call_start) = 12 as is_new,
        max(time_call_start) as started,
        max(time_call_end) as ended,
        max(agent_id) as agent_id
    from clean_call_rows
    group by 1, 2
),
first_run as (
    select call_id, is_new, lead(started) over by_agent as next, lag(started) over by_agent as prev
    from calls
    where not is_new
    window by_agent as (partition by agent_id order by started, call_id)
),
second_run as (
    select
        *,
        lead(started) over by_agent as next,
        lag(started) over by_agent as prev
    from (select * from calls qualify is_new = max(is_new) over (partition by call_id, ended))
    window by_agent as (partition by agent_id order by started, call_id)
)
select
    call_id,
    ended as time_call_end,
    agent_id,
    b.next as time_agent_next_call,
    b.prev as time_agent_prev_call,
    if(is_new or (a.next, a.prev) is distinct from (b.next, b.prev), 2, 1)::bigint as run_id
from second_run b
left join first_run a using (call_id, is_new)
