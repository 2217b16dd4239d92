-- uses: clean_call_rows, collect_calls, blend_outcomes_to_calls
select *
from (
    select c.*, sum_outcome_amount
    from collect_calls c
    join blend_outcomes_to_calls using (call_id)
    union all
    select call_id, max(columns(* exclude (call_id, loaded_at))), 2, null
    from clean_call_rows
    where month(time_call_start) = 12
    group by call_id
)
qualify run_id = max(run_id) over (partition by call_id, time_call_end)
