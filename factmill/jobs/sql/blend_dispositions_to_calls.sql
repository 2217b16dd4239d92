-- uses: collect_calls, assigned_dispositions
select
    call_id,
    max(columns('flg_')),
    min(time_disposition_made) as time_first_disposition_made,
    max(time_disposition_made) as time_last_disposition_made,
    1::bigint as run_id
from collect_calls
left join assigned_dispositions using (call_id)
group by call_id
