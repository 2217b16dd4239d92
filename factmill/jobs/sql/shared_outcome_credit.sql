-- uses: collect_calls, collect_outcomes
select call_id, nullif(count(share), 0) as cnt_outcomes, sum(share) as shared_amount
from collect_calls
left join (
    select
        call_id,
        sum_outcome_amount::double / count(*) over (partition by o.customer_id, date_outcome) as share
    from collect_outcomes o
    join collect_calls c
        on c.customer_id = o.customer_id and date_outcome - time_call_start::date between 0 and 14
) using (call_id)
group by call_id
