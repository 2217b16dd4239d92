-- uses: call_centre_flow, collect_crm, collect_dispositions, collect_outcomes, rollup_agent_calls
select fact_id, column_name, n_rows, n_filled
from (
    select 'calls' as fact_id, count(*) as n_rows, count(columns(*)) from call_centre_flow
    union all by name
    select 'crm' as fact_id, count(*) as n_rows, count(columns(*)) from collect_crm
    union all by name
    select 'dispositions' as fact_id, count(*) as n_rows, count(columns(*)) from collect_dispositions
    union all by name
    select 'outcomes' as fact_id, count(*) as n_rows, count(columns(*)) from collect_outcomes
    union all by name
    select 'agent_calls' as fact_id, count(*) as n_rows, count(columns(*)) from rollup_agent_calls
) unpivot (n_filled for column_name in (columns(* exclude (fact_id, n_rows))))
