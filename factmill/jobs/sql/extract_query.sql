select
    call_id as call_ref,
    coalesce(trim(agent_id, ' '), 'unknown') as agent_login,
    (sign(call_duration) * ((abs(call_duration::bigint) * 100 + 30) // 60) * 0.01)::decimal(12, 2) as minutes,
    loaded_at::date as load_date
from calltable
