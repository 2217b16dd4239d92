-- uses: collect_calls
select
    agent_id,
    date_month,
    n as cnt_calls,
    avg(num_duration_seconds) filter (where place > n // 10 and place <= n - n // 10) as trimmed_mean_seconds
from (
    select
        *,
        date_trunc('month', time_call_start)::date as date_month,
        count(*) over (partition by agent_id, date_month) as n,
        row_number() over (partition by agent_id, date_month order by num_duration_seconds) as place
    from collect_calls
)
group by 1, 2, 3
