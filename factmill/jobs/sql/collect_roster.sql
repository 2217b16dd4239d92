select
    lower(trim(agent_id, ' ')) as agent_id,
    valid_from as date_start,
    coalesce(valid_to, date '2199-12-31') as date_expire,
    max(team_id) as team_id,
    max(site) as site
from agent_roster
where agent_id is not null and valid_from is not null
group by 1, 2, 3
