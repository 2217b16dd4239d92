-- uses: clean_crm_rows
select
    customer_id,
    date_trunc('month', date_data)::date as date_month,
    max(date_data) as data_date,
    max(cat_attrib) as customer_cat_attrib,
    max(num_attrib) as customer_num_attrib,
    max(loaded_at) as loaded_at
from clean_crm_rows
group by 1, 2
