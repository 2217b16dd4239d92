-- uses: collect_calls, blend_agent_neighbour_calls, blend_dispositions_to_calls, blend_outcomes_to_calls
select c.*, time_agent_next_call, time_agent_prev_call, d.* exclude (call_id, run_id), sum_outcome_amount
from collect_calls c
join blend_agent_neighbour_calls n on n.call_id = c.call_id
join blend_dispositions_to_calls d on d.call_id = c.call_id
join blend_outcomes_to_calls o on o.call_id = c.call_id
