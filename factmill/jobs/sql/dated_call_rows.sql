select
    call_id,
    to_timestamp(call_start_epoch) as time_call_start,
    to_timestamp(call_start_epoch + call_duration) as time_call_end,
    call_duration as num_duration_seconds,
    trim(customer_id, ' ') as customer_id,
    lower(trim(agent_id, ' ')) as agent_id,
    call_duration // 60 as num_duration_minutes,
    loaded_at
from calltable
where call_id is not null and customer_id is not null and agent_id is not null
    and call_duration > 10
    and call_start_epoch >= epoch(date '1900-01-01')
    and call_start_epoch < epoch(date '2100-01-01')
