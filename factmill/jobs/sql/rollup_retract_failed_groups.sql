-- uses: collect_calls
with quarters as (
    select
        customer_id,
        date_trunc('quarter', time_call_start)::date as date_quarter,
        arg_min(call_id, time_call_start) as call_id,
        count(*) as calls,
        count(*) filter (where time_call_start < date '2020-08-15') as early_calls,
        if(early_calls > 0, 1, 2)::bigint as run_id
    from collect_calls
    group by 1, 2
)
select 'keep' as policy, * exclude (calls, early_calls) from quarters where calls = 1 or early_calls = 1
union all
select 'retract', * exclude (calls, early_calls) from quarters where calls = 1
