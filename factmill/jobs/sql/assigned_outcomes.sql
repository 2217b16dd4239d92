-- uses: collect_calls, collect_outcomes
select
    c.call_id,
    o.*,
    max(date_outcome - time_call_start::date) over (partition by o.customer_id, date_outcome) as lag_days
from collect_outcomes o
join collect_calls c on c.customer_id = o.customer_id and time_call_start::date <= date_outcome
qualify row_number() over (
    partition by o.customer_id, date_outcome
    order by time_call_start::date desc, time_call_start, call_id desc
) = 1
