-- uses: collect_calls, blend_outcomes_to_calls
select
    agent_id,
    date_trunc('month', c.time_call_start)::date as date_month,
    count(*) as cnt_calls,
    count(o.sum_outcome_amount) as cnt_converted,
    sum(o.sum_outcome_amount) as sum_outcome_amount,
    sum(num_duration_seconds)::bigint as sum_seconds,
    cnt_converted / cnt_calls as conversion_rate,
    3600 * sum(o.sum_outcome_amount)::double / sum_seconds as amount_per_hour
from collect_calls c
join blend_outcomes_to_calls o using (call_id)
group by 1, 2
having cnt_calls >= 10 and cnt_converted > 0
