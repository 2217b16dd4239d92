-- uses: clean_outcome_rows
select customer_id, date_outcome, sum(distinct amount) as total_amount, 0::bigint as run_id
from clean_outcome_rows
where year(date_outcome) between 1900 and 2099
group by customer_id, date_outcome
