-- uses: clean_crm_rows, collect_crm
select
    customer_id,
    date_data,
    if(loaded_at is null, f.num_attrib, c.num_attrib) as num_attrib,
    f.cat_attrib,
    if(loaded_at is null, 1, 2)::bigint as run_id,
    loaded_at as time_corrected
from collect_crm f
left join (
    select * from clean_crm_rows
    where loaded_at::date - date_data > 7
    qualify row_number() over (
        partition by customer_id, date_data order by loaded_at desc, num_attrib desc nulls first
    ) = 1
) c using (customer_id, date_data)
