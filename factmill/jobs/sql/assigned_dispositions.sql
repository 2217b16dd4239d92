-- uses: collect_calls, collect_dispositions
select c.call_id, d.*
from collect_dispositions d
join collect_calls c
    on c.agent_id = d.agent_id
    and c.customer_id = d.customer_id
    and time_disposition_made::date = time_call_start::date
    and epoch(time_disposition_made) between epoch(time_call_start) - 120 and epoch(time_call_end) + 120
qualify row_number() over (
    partition by d.agent_id, time_disposition_made
    order by
        time_disposition_made between time_call_start and time_call_end desc,
        greatest(
            epoch(time_disposition_made) - epoch(time_call_end),
            epoch(time_call_start) - epoch(time_disposition_made)
        ) desc,
        call_id desc
) = 1
