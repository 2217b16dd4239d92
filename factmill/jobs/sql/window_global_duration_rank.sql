-- uses: collect_calls
select
    call_id,
    num_duration_seconds,
    row_number() over by_length as overall_position,
    rank() over (order by num_duration_seconds desc) as duration_rank,
    sum(num_duration_seconds) over by_length::bigint as cumulative_seconds,
    ntile(100) over by_length::int as percentile_group
from collect_calls
window by_length as (order by num_duration_seconds desc, call_id)
