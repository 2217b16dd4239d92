-- uses: collect_crm
select
    customer_id,
    date_data,
    num_attrib,
    if(month(date_data) < 7, 2, 3)::bigint as run_id,
    if(month(date_data) < 7, null, cat_attrib) as cat_attrib
from collect_crm
