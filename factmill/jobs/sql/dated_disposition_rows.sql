select
    lower(trim(agent_id, ' ')) as agent_id,
    to_timestamp(disposition_epoch) as time_disposition_made,
    trim(customer_id, ' ') as customer_id,
    (lower(trim(disp_code, ' ')) = 'k')::bigint as flg_k_disp_made,
    (lower(trim(disp_code, ' ')) = 'm')::bigint as flg_m_disp_made,
    (lower(trim(disp_code, ' ')) = 'a')::bigint as flg_a_disp_made,
    loaded_at
from calldispositions
where agent_id is not null and customer_id is not null
    and lower(trim(disp_code, ' ')) in ('k', 'm', 'a')
    and disposition_epoch >= epoch(date '1900-01-01')
    and disposition_epoch < epoch(date '2100-01-01')
