-- uses: clean_disposition_rows
select
    agent_id,
    time_disposition_made,
    max(customer_id) as customer_id,
    max(columns('flg_')),
    1::bigint as run_id
from clean_disposition_rows
group by agent_id, time_disposition_made
