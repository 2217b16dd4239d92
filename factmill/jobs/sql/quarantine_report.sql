-- uses: outcome_amounts, parsed_dialer_lines
select fact_id, problem, count(*) as n_rows, max(text) as example
from (
    select 'outcomes' as fact_id, 'unreadable_amount' as problem, outcome_code as text
    from outcome_amounts
    where year(outcome_date) = 2020 and outcome_code is not null and amount is null
    union all
    select 'dialer_calls', problem, line from parsed_dialer_lines where problem is not null
)
group by fact_id, problem
