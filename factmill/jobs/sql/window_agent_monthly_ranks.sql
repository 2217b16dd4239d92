-- uses: collect_calls
select
    *,
    rank() over by_calls::int as calls_rank,
    dense_rank() over by_calls::int as calls_dense_rank,
    percent_rank() over by_calls as relative_rank,
    cume_dist() over by_calls as cumulative_share,
    ntile(4) over (partition by date_month order by cnt_calls desc, agent_id)::int as quartile
from (
    select agent_id, date_trunc('month', time_call_start)::date as date_month, count(*) as cnt_calls
    from collect_calls
    group by 1, 2
)
window by_calls as (partition by date_month order by cnt_calls desc)
