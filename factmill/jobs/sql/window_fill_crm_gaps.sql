-- uses: collect_crm
select
    customer_id,
    date_data,
    last_value(s.num_attrib ignore nulls) over history as num_attrib,
    coalesce(last_value(s.cat_attrib ignore nulls) over history, 'unknown') as cat_attrib,
    lag(s.num_attrib) over history as prev_num_attrib
from collect_crm s
window history as (partition by customer_id order by date_data)
