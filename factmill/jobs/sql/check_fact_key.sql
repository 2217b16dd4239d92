select
    customer_id,
    date_data,
    if(customer_id is null or date_data is null, 'null_key', 'repeated_key') as problem,
    count(*) as n_records
from (select trim(customer_id, ' ') as customer_id, data_date as date_data from crm)
group by customer_id, date_data
having problem = 'null_key' or n_records > 1
