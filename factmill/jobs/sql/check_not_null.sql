select 'call_id' as column_name, * from calltable where call_id is null
union all
select 'call_start_epoch', * from calltable where call_start_epoch is null
union all
select 'call_duration', * from calltable where call_duration is null
union all
select 'customer_id', * from calltable where customer_id is null
union all
select 'agent_id', * from calltable where agent_id is null
