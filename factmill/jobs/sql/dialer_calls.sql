-- uses: parsed_dialer_lines
select
    call_id,
    max(started) as time_call_start,
    max(started + to_seconds(seconds)) as time_call_end,
    max(seconds) as num_duration_seconds,
    max(trim(customer_id, ' ')) as customer_id,
    max(lower(trim(agent_id, ' '))) as agent_id,
    max(seconds // 60) as num_duration_minutes,
    1::bigint as run_id
from parsed_dialer_lines
where problem is null and seconds > 10 and year(started) = 2020
group by call_id
