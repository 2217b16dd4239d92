-- uses: collect_calls
select
    call_id,
    recording_id,
    has_consent::int as has_consent,
    hold_count,
    ((epoch_us(recorded_at) - epoch_us(time_call_start)) * 0.000001)::decimal(20, 6) as seconds_to_recording
from collect_calls
left join (
    select * from call_recordings qualify recording_id = min(recording_id) over (partition by call_id)
) using (call_id)
