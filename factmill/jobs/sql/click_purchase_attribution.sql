with merged as (
    select
        event_type,
        event_id,
        max(user_id) as user_id,
        max(ts) as ts,
        max(try_cast(value::varchar as decimal(18, 2))) as value
    from events
    where user_id is not null and ts is not null
    group by event_type, event_id
),
credited as (
    select c.event_id, p.value as earned
    from merged p
    join merged c on c.user_id = p.user_id and p.ts between c.ts and c.ts + interval 168 hour
    where p.event_type = 'purchase' and c.event_type = 'click'
    qualify row_number() over (partition by p.event_id order by c.ts desc, c.event_id desc) = 1
)
select
    user_id,
    ts::date as date_click,
    count(distinct c.event_id) as cnt_clicks,
    count(p.event_id) as cnt_purchases,
    sum(earned) as sum_value
from merged c
left join credited p on p.event_id = c.event_id
where event_type = 'click'
group by 1, 2
