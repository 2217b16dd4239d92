select
    trim(customer_id, ' ') as customer_id,
    data_date as date_data,
    customer_num_attrib as num_attrib,
    customer_cat_attrib as cat_attrib,
    loaded_at
from crm
where customer_id is not null and data_date is not null
