-- uses: collect_calls
select
    call_id,
    agent_id,
    count(*) over last_hour as cnt_calls_last_hour,
    sum(num_duration_seconds) over last_hour::bigint as sum_seconds_last_hour,
    max(num_duration_seconds) over last_hour as max_seconds_last_hour
from collect_calls
window last_hour as (partition by agent_id order by epoch(time_call_start) range 3600 preceding)
