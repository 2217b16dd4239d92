select
    tag,
    recorded_at::date as date_recorded,
    count(distinct recording_id) as cnt_recordings,
    count(distinct recording_id) filter (where has_consent) as cnt_consented
from (select *, lower(trim(unnest(tags), ' ')) as tag from call_recordings)
where recorded_at is not null and tag <> ''
group by 1, 2
