-- uses: assigned_dispositions
select
    call_id,
    count(*) as n_sources,
    min(time_disposition_made) as time_first_disposition_made,
    max(time_disposition_made) as time_last_disposition_made
from assigned_dispositions
group by call_id
having count(*) > 1
