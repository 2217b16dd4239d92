-- uses: collect_calls, collect_crm
select call_id, max(date_data) as date_data, max(columns('_attrib'))
from collect_calls c
left join collect_crm s
    on s.customer_id = c.customer_id
    and date_data <= time_call_start::date
    and date_data >= time_call_start::date - 90
group by call_id
