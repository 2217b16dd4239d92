-- uses: collect_outcomes, collect_crm
select *, if(month(date_day) <= 4, 1, 3)::bigint as run_id
from (
    select customer_id, 'spend' as measure, date_outcome as date_day, sum_outcome_amount as num_value
    from collect_outcomes
    union all
    select customer_id, 'worth', date_data, num_attrib from collect_crm
)
where month(date_day) not between 5 and 7
