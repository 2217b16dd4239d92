-- uses: collect_outcomes
select
    * exclude (run_id),
    sum(sum_outcome_amount) over history as running_amount,
    avg(sum_outcome_amount) over (history rows 2 preceding) as moving_average,
    sum_outcome_amount::double / sum(sum_outcome_amount) over (partition by customer_id) as share_of_total
from collect_outcomes
window history as (partition by customer_id order by date_outcome)
