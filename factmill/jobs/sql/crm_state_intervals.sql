-- uses: collect_crm
select
    customer_id,
    min(date_data) as date_start,
    lead(date_start, 1, date '2199-12-31') over (partition by customer_id order by date_start) as date_expire,
    cat_attrib,
    count(*) as cnt_snapshots
from (
    select
        *,
        row_number() over (partition by customer_id order by date_data)
            - row_number() over (partition by customer_id, cat_attrib order by date_data) as series
    from collect_crm
)
group by customer_id, cat_attrib, series
