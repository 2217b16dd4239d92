-- uses: collect_outcomes
select
    customer_id,
    date_outcome,
    sum_outcome_amount,
    campaign_id,
    (date_outcome - start_date)::int as days_from_launch
from collect_outcomes
left join campaigns on start_date is not null
qualify row_number() over (
    partition by customer_id, date_outcome order by abs(days_from_launch), campaign_id desc
) = 1
