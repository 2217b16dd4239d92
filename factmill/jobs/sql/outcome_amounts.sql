select
    *,
    case
        when regexp_full_match(outcome_code, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
            and abs(try_cast(outcome_code as decimal(38, 10))) < 10000000000
        then try_cast(outcome_code as decimal(38, 10))
    end as amount
from outcomes
