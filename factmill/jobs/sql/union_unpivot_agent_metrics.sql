-- uses: rollup_agent_calls
select agent_id, date_call, metric, metric_value
from rollup_agent_calls
unpivot (metric_value for metric in (cnt_calls, flg_k_disp_made, flg_m_disp_made, flg_a_disp_made))
