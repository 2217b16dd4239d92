select * replace (
    recorded_at::timestamp as recorded_at,
    has_consent::int as has_consent,
    channels::smallint as channels,
    try_cast(silence_ratio::double::varchar as decimal(38, 10)) as silence_ratio,
    try_cast(quality_score::varchar as decimal(38, 10)) as quality_score,
    '\x' || lower(hex(checksum)) as checksum
)
from call_recordings
