-- uses: collect_calls, blend_dispositions_to_calls
select
    agent_id,
    time_call_start::date as date_call,
    sum(columns('flg_'))::bigint,
    count(*) as cnt_calls,
    1::bigint as run_id
from collect_calls
join blend_dispositions_to_calls using (call_id)
group by 1, 2
