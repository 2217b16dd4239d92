-- uses: collect_calls
select
    customer_id,
    date_trunc('week', time_call_start)::date as date_week,
    count(*) as cnt_calls,
    sum(num_duration_seconds)::bigint as sum_seconds,
    min(time_call_start) as time_first_call,
    max(time_call_start) as time_last_call
from collect_calls
group by 1, 2
having count(*) >= 3 and count(distinct agent_id) >= 2
