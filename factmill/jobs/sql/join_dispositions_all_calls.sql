-- uses: collect_calls, collect_dispositions
select
    call_id,
    nullif(count(time_disposition_made), 0) as cnt_dispositions,
    max(columns('flg_')),
    min(time_disposition_made) as time_first_disposition_made,
    max(time_disposition_made) as time_last_disposition_made
from collect_calls c
left join collect_dispositions d
    on d.agent_id = c.agent_id
    and d.customer_id = c.customer_id
    and time_disposition_made::date = time_call_start::date
    and epoch(time_disposition_made) between epoch(time_call_start) - 120 and epoch(time_call_end) + 120
group by call_id
