-- uses: collect_calls, collect_dispositions
select
    agent_id,
    time_disposition_made,
    first(call_id order by gap, call_id desc) as call_id,
    min(gap)::int as gap_seconds,
    count(call_id) as n_candidates
from collect_dispositions
left join (
    select
        agent_id,
        time_disposition_made,
        call_id,
        greatest(
            0,
            epoch(time_call_start) - epoch(time_disposition_made),
            epoch(time_disposition_made) - epoch(time_call_end)
        ) as gap
    from collect_dispositions
    join collect_calls using (agent_id, customer_id)
    where gap <= 120
) using (agent_id, time_disposition_made)
group by 1, 2
