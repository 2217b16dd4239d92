-- uses: collect_calls, collect_outcomes
select call_id, customer_id, time_call_start
from collect_calls c
where exists (
    select 1 from collect_outcomes o
    where o.customer_id = c.customer_id and month(date_outcome) = 6 and date_outcome >= time_call_start::date
)
