-- uses: collect_calls
select
    call_id,
    to_timestamp(hour) as time_hour,
    agent_id,
    (least(until, hour + 3600) - greatest(since, hour))::int as seconds_in_hour
from (
    select
        *,
        epoch(time_call_start)::bigint as since,
        least(epoch(time_call_end), epoch(date '2021-01-01'))::bigint as until,
        unnest(range(since // 3600 * 3600, until, 3600)) as hour
    from collect_calls
)
