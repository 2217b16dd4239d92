-- uses: dated_call_rows, dated_disposition_rows, clean_outcome_rows
with runs(q, first_day, last_day) as (
    values (1, date '2020-01-01', date '2020-12-31'), (2, date '2021-01-01', date '2021-01-01')
),
call_batches as (
    select q as loaded_by, call_id, max(columns(* exclude (q, first_day, last_day, call_id, loaded_at)))
    from dated_call_rows
    join runs on time_call_start::date between first_day and last_day
    group by q, call_id
),
dispositions as (
    select q as loaded_by, agent_id, time_disposition_made as made, max(columns('customer_id|flg_'))
    from dated_disposition_rows
    join runs on time_disposition_made::date between first_day and last_day
    group by 1, 2, 3
),
spend as (
    select q as loaded_by, customer_id, date_outcome, sum(distinct amount) as amount
    from clean_outcome_rows
    join runs on date_outcome between first_day and last_day
    group by 1, 2, 3
),
-- The calls fact as each run's blends find it.
calls as (
    select q, call_batches.*
    from call_batches
    join runs on loaded_by <= q
    qualify loaded_by = max(loaded_by) over (partition by q, call_id, time_call_end)
),
disposition_candidates as (
    select c.*, d.made, d.flg_k_disp_made, d.flg_m_disp_made, d.flg_a_disp_made
    from calls c
    join dispositions d
        on d.loaded_by <= q
        and d.agent_id = c.agent_id
        and d.customer_id = c.customer_id
        and made::date = time_call_start::date
        and epoch(made) between epoch(time_call_start) - 120 and epoch(time_call_end) + 120
    qualify max(d.loaded_by) over (partition by q, call_id, c.loaded_by) = q
),
flags as (
    select
        call_id,
        loaded_by,
        max(columns('flg_')),
        min(made) as time_first_disposition_made,
        max(made) as time_last_disposition_made
    from (
        select * from disposition_candidates
        qualify row_number() over (
            partition by q, agent_id, made
            order by
                made between time_call_start and time_call_end desc,
                greatest(epoch(made) - epoch(time_call_end), epoch(time_call_start) - epoch(made)) desc,
                call_id desc,
                time_call_end desc
        ) = 1
    )
    group by q, call_id, loaded_by
    qualify q = max(q) over (partition by call_id, loaded_by)
),
outcome_candidates as (
    select c.*, date_outcome, amount
    from calls c
    join spend s
        on s.loaded_by <= q and s.customer_id = c.customer_id and time_call_start::date <= date_outcome
    qualify max(s.loaded_by) over (partition by q, call_id, c.loaded_by) = q
),
credits as (
    select call_id, loaded_by, sum(amount) as sum_outcome_amount
    from (
        select * from outcome_candidates
        qualify row_number() over (
            partition by q, customer_id, date_outcome
            order by time_call_start::date desc, time_call_start, call_id desc, time_call_end desc
        ) = 1
    )
    group by q, call_id, loaded_by
    qualify q = max(q) over (partition by call_id, loaded_by)
)
select
    c.* exclude (q, loaded_by),
    lead(time_call_start) over by_agent as time_agent_next_call,
    lag(time_call_start) over by_agent as time_agent_prev_call,
    f.* exclude (call_id, loaded_by),
    sum_outcome_amount,
    count(*) over (partition by agent_id, time_call_start::date) as cnt_agent_day_calls
from calls c
left join flags f on f.call_id = c.call_id and f.loaded_by = c.loaded_by
left join credits o on o.call_id = c.call_id and o.loaded_by = c.loaded_by
where q = 2
window by_agent as (partition by agent_id order by time_call_start, c.call_id, time_call_end)
