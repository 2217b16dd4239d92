-- uses: join_backfill_delta_scope, blend_outcomes_to_calls
select
    date_trunc('month', time_call_start)::date as date_month,
    count(*) filter (where stored.sum_outcome_amount is distinct from due.sum_outcome_amount)
        as cnt_calls_adrift,
    coalesce(sum(stored.sum_outcome_amount), 0) as amount_stored,
    coalesce(sum(due.sum_outcome_amount), 0) as amount_due
from join_backfill_delta_scope stored
join blend_outcomes_to_calls due using (call_id)
group by 1
