-- uses: clean_crm_rows
select customer_id, date_data, max(columns('_attrib')), 1::bigint as run_id
from clean_crm_rows
where year(date_data) = 2020
group by customer_id, date_data
