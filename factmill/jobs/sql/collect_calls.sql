-- uses: clean_call_rows
select call_id, max(columns(* exclude (call_id, loaded_at))), 1::bigint as run_id
from clean_call_rows
group by call_id
