-- uses: rollup_agent_calls, collect_roster
select
    team_id,
    date_trunc('month', date_call)::date as date_month,
    count(distinct agent_id) as cnt_agents,
    count(*) as cnt_agent_days,
    sum(cnt_calls)::bigint as cnt_calls,
    sum(columns('flg_'))::bigint
from (
    select a.*, team_id
    from rollup_agent_calls a
    join collect_roster r on r.agent_id = a.agent_id and date_start <= date_call and date_call < date_expire
    qualify row_number() over (
        partition by a.agent_id, date_call order by date_start desc, date_expire desc
    ) = 1
)
where team_id is not null
group by 1, 2
