-- uses: collect_calls, collect_dispositions, collect_outcomes
select *, 1::bigint as run_id
from (
    select
        customer_id,
        'call' as event_kind,
        call_id as event_ref,
        time_call_start as time_event,
        num_duration_seconds::decimal(38, 10) as num_value
    from collect_calls
    union all
    select customer_id, 'disposition', agent_id, time_disposition_made, null from collect_dispositions
    union all
    select customer_id, 'outcome', '', date_outcome::timestamptz, sum_outcome_amount from collect_outcomes
)
where customer_id <> ''
