-- uses: clean_outcome_rows
select customer_id, date_outcome, sum(distinct amount) as sum_outcome_amount, 1::bigint as run_id
from clean_outcome_rows
where year(date_outcome) = 2020
group by customer_id, date_outcome
