select
    source_table,
    days_late,
    count(*) as n_rows,
    sum(count(*)) over (partition by source_table order by days_late nulls last)
        / sum(count(*)) over (partition by source_table) as share_landed
from (
    select
        source_table,
        case when happened >= epoch(date '1971-01-01') and happened < epoch(date '2100-01-01')
            then greatest(loaded_at::date - to_timestamp(happened)::date, 0)::int
        end as days_late
    from (
        select 'calltable' as source_table, call_start_epoch as happened, loaded_at from calltable
        union all
        select 'calldispositions', disposition_epoch, loaded_at from calldispositions
        union all
        select 'outcomes', epoch(outcome_date), loaded_at from outcomes
        union all
        select 'crm', epoch(data_date), loaded_at from crm
        union all
        select 'product_ownership', epoch(subscription_date), loaded_at from product_ownership
    )
)
group by source_table, days_late
