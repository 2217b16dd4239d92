-- uses: collect_calls, dialer_calls
select * exclude (run_id)
from (
    select *, 'switch' as source_system from collect_calls
    union all
    select *, 'dialer' from dialer_calls
)
qualify row_number() over (partition by call_id order by num_duration_seconds desc, source_system desc) = 1
