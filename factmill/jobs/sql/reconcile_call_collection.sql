-- uses: clean_call_rows, collect_calls
with remaining as (
    select
        count(*) as at_first,
        count(call_id || customer_id || agent_id) as with_ids,
        count(call_id || customer_id || agent_id) filter (where call_duration > 10) as long_enough,
        (select count(*) from clean_call_rows) as in_range,
        (select count(*) from collect_calls) as kept
    from calltable
)
select
    unnest(['null_id', 'too_short', 'out_of_range', 'merged', 'kept']) as fate,
    unnest([at_first - with_ids, with_ids - long_enough, long_enough - in_range, in_range - kept, kept])
        as n_rows
from remaining
