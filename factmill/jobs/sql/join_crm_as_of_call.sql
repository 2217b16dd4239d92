-- uses: collect_calls, collect_crm
select call_id, c.customer_id, date_data, num_attrib, cat_attrib
from collect_calls c
asof left join collect_crm s on s.customer_id = c.customer_id and time_call_start::date >= date_data
