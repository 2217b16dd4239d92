-- uses: backfill_late_calls
select old.*, new.time_call_end as time_corrected_end
from backfill_late_calls old
join backfill_late_calls new on new.call_id = old.call_id and new.run_id > old.run_id
where abs(epoch(new.time_call_start) - epoch(old.time_call_start)) <= 600
