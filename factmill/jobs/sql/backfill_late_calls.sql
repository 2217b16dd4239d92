-- uses: clean_call_rows
select *
from (
    select call_id, max(columns(* exclude (call_id, loaded_at))), 1::bigint as run_id
    from clean_call_rows
    where loaded_at < date '2020-07-01' and time_call_start < date '2020-07-01'
    group by call_id
    union all
    select call_id, max(columns(* exclude (call_id, loaded_at))), 2
    from clean_call_rows
    where time_call_start >= date '2020-06-01'
    group by call_id
)
qualify run_id = max(run_id) over (partition by call_id, time_call_end)
