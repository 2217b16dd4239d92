select *
from calltable
where call_id is not null
qualify row_number() over (
    partition by call_id
    order by
        loaded_at desc nulls first,
        call_start_epoch desc nulls first,
        call_duration desc nulls first,
        customer_id desc nulls first,
        agent_id desc nulls first
) = 1
