-- uses: collect_calls
select
    call_id,
    nullif(count(campaign_id), 0) as cnt_campaigns,
    min(time_call_start::date - start_date)::int as days_since_launch
from collect_calls
left join campaigns
    on time_call_start::date >= start_date and time_call_start::date < coalesce(end_date, 'infinity')
group by call_id
