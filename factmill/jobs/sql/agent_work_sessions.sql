-- uses: collect_calls
with reaching as (
    select
        *,
        epoch(time_call_start) as since,
        epoch(time_call_end) as until,
        max(until) over (
            partition by agent_id order by since, call_id rows between unbounded preceding and 1 preceding
        ) as reach
    from collect_calls
),
numbered as (
    select
        *,
        count(*) filter (where since - reach > 1800) over (partition by agent_id order by since) as session
    from reaching
)
select
    agent_id,
    min(time_call_start) as time_session_start,
    max(time_call_end) as time_session_end,
    count(*) as cnt_calls,
    sum(greatest(0, until - greatest(since, reach)))::bigint as busy_seconds,
    busy_seconds / (max(until) - min(since)) as occupancy
from numbered
group by agent_id, session
