-- uses: collect_outcomes, assigned_outcomes
select
    date_trunc('month', date_outcome)::date as date_month,
    count(call_id) as cnt_credited,
    count(*) - count(call_id) as cnt_uncredited,
    coalesce(sum(o.sum_outcome_amount) filter (where call_id is not null), 0) as amount_credited,
    coalesce(sum(o.sum_outcome_amount) filter (where call_id is null), 0) as amount_uncredited
from collect_outcomes o
left join assigned_outcomes using (customer_id, date_outcome)
group by 1
