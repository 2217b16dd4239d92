-- uses: collect_calls
with candidates as (
    select
        recording_id,
        c.call_id,
        epoch_us(recorded_at) - epoch_us(time_call_start) as gap,
        coalesce(r.call_id = c.call_id, false)::int as id_agrees,
        count(*) over (partition by recording_id) as n
    from call_recordings r
    join collect_calls c
        on epoch_us(time_call_start) between epoch_us(recorded_at) - 5000000 and epoch_us(recorded_at) + 5000000
    qualify row_number() over (partition by recording_id order by id_agrees desc, abs(gap), c.call_id desc) = 1
)
select
    recording_id,
    c.call_id as matched_call_id,
    (gap * 0.000001)::decimal(20, 6) as gap_seconds,
    id_agrees,
    coalesce(n, 0) as n_candidates
from call_recordings
left join candidates c using (recording_id)
