-- uses: outcome_amounts
select trim(customer_id, ' ') as customer_id, outcome_date as date_outcome, amount, loaded_at
from outcome_amounts
where customer_id is not null and amount > 0
