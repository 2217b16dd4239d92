-- uses: collect_calls, collect_outcomes, join_crm_as_of_call, join_products_at_call, blend_outcomes_to_calls
select
    call_id,
    c.customer_id,
    agent_id,
    c.time_call_start,
    num_attrib,
    cat_attrib,
    coalesce(cnt_products, 0) as cnt_products,
    count(*) over (
        partition by c.customer_id
        order by epoch(c.time_call_start)
        range between 30 * 86400 preceding and 1 preceding
    ) as cnt_calls_prior_30d,
    (
        select coalesce(sum(o.sum_outcome_amount), 0)
        from collect_outcomes o
        where o.customer_id = c.customer_id and c.time_call_start::date - date_outcome between 1 and 90
    ) as amount_prior_90d,
    sum_outcome_amount
from collect_calls c
join join_crm_as_of_call using (call_id)
join join_products_at_call using (call_id)
join blend_outcomes_to_calls using (call_id)
