-- uses: collect_calls
select call_id, cnt_follow_ups, cnt_same_agent, time_first_follow_up
from collect_calls
left join (
    select
        c.call_id,
        count(*) as cnt_follow_ups,
        count(*) filter (where f.agent_id = c.agent_id) as cnt_same_agent,
        min(f.time_call_start) as time_first_follow_up
    from collect_calls c
    join collect_calls f
        on f.customer_id = c.customer_id
        and f.time_call_start > c.time_call_end
        and f.time_call_start <= c.time_call_end + to_seconds(604800)
    group by c.call_id
) using (call_id)
