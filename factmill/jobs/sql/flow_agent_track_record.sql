-- uses: call_centre_flow
select
    call_id,
    agent_id,
    flg_k_disp_made,
    sum_outcome_amount,
    count(*) over history as cnt_prior_calls,
    coalesce(sum(sum_outcome_amount) over history, 0) as amount_prior,
    avg(coalesce(flg_k_disp_made, 0)) over recent as recent_k_rate,
    case when cnt_prior_calls > 0 then
        greatest(epoch(time_call_start) - epoch(max(time_call_end) over history), 0)::bigint
    end as idle_seconds
from call_centre_flow
window
    history as (
        partition by agent_id order by time_call_start, call_id
        rows between unbounded preceding and 1 preceding
    ),
    recent as (
        partition by agent_id order by time_call_start, call_id
        rows between 100 preceding and 1 preceding
    )
