-- uses: clean_crm_rows
select customer_id, date_data, max(columns('_attrib'))
from clean_crm_rows
group by customer_id, date_data
qualify date_data = max(date_data) over (partition by customer_id)
