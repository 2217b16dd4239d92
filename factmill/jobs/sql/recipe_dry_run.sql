-- uses: clean_crm_rows
select
    customer_id,
    date_data,
    max(columns('_attrib')),
    2::bigint as run_id,
    if(min(loaded_at) < date '2020-07-01', 'replace', 'insert') as action
from clean_crm_rows
where date_data between date '2020-06-01' and date '2020-12-31'
group by customer_id, date_data
