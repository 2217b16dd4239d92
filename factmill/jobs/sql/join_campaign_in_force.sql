-- uses: collect_calls
select call_id, campaign_id, campaign_name, priority
from collect_calls
left join campaigns
    on time_call_start::date >= start_date and time_call_start::date < coalesce(end_date, 'infinity')
qualify row_number() over (
    partition by call_id order by priority desc nulls first, start_date desc, campaign_id desc
) = 1
