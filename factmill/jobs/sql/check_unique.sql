select call_id as unique_field, count(*) as n_records
from calltable
where call_id is not null
group by call_id
having count(*) > 1
