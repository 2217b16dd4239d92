-- uses: collect_calls, collect_outcomes, blend_outcomes_to_calls
select call_id, amount_before, sum_outcome_amount, 2::bigint as run_id
from blend_outcomes_to_calls
left join (
    select call_id, sum(sum_outcome_amount) as amount_before
    from (
        select call_id, sum_outcome_amount
        from collect_outcomes o
        join collect_calls c on c.customer_id = o.customer_id and time_call_start::date <= date_outcome
        where month(time_call_start) < 7
        qualify row_number() over (
            partition by o.customer_id, date_outcome
            order by time_call_start::date desc, time_call_start, call_id desc
        ) = 1
    )
    group by call_id
) using (call_id)
