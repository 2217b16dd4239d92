select
    line,
    fields[1] as call_id,
    try_cast(fields[2] as timestamptz) as started,
    try_cast(fields[3] as int) as seconds,
    fields[4] as customer_id,
    fields[5] as agent_id,
    case
        when len(fields) <> 5 then 'wrong_field_count'
        when call_id = '' then 'bad_call_id'
        when started is null or strftime(started, '%Y-%m-%d %H:%M:%S') <> fields[2] then 'bad_call_start'
        when not regexp_full_match(fields[3], '[0-9]{1,9}') then 'bad_call_duration'
    end as problem
from (
    select line, string_split(line, '|') as fields
    from (select unnest(regexp_split_to_array(line_text, '\r\n|\r|\n')) as line from dialer_lines)
)
