-- uses: collect_calls
select instant::date as date_day, in_progress::bigint as peak_calls, instant as time_peak
from (
    select instant, sum(sum(change)) over (order by instant) as in_progress
    from (
        select time_call_start as instant, 1 as change from collect_calls
        union all
        select time_call_end, -1 from collect_calls
        union all
        select (date '2020-01-01' + unnest(range(366))::int)::timestamptz, 0
    )
    group by instant
)
where year(instant) = 2020 and in_progress > 0
qualify row_number() over (partition by date_day order by in_progress desc, instant) = 1
