-- uses: collect_calls, join_crm_as_of_call, blend_outcomes_to_calls
select
    *,
    cnt_converted / cnt_calls as conversion_rate,
    conversion_rate / nullif(sum(cnt_converted) over peers / sum(cnt_calls) over peers, 0) as lift
from (
    select
        agent_id,
        coalesce(cat_attrib, 'unknown') as category,
        count(*) as cnt_calls,
        count(sum_outcome_amount) as cnt_converted,
        sum(sum_outcome_amount) as sum_outcome_amount
    from collect_calls
    join join_crm_as_of_call using (call_id)
    join blend_outcomes_to_calls using (call_id)
    group by 1, 2
)
window peers as (partition by category)
