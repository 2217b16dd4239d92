-- uses: collect_calls
select
    agent_id,
    date_trunc('hour', time_call_start) as time_hour,
    count(*) as cnt_calls,
    sum(num_duration_seconds)::bigint as sum_seconds,
    min(num_duration_seconds) as min_seconds,
    max(num_duration_seconds) as max_seconds,
    count(*) filter (where num_duration_seconds < 60) as cnt_short,
    count(*) filter (where num_duration_seconds >= 60 and num_duration_seconds < 600) as cnt_medium,
    count(*) filter (where num_duration_seconds >= 600) as cnt_long
from collect_calls
group by 1, 2
