-- uses: dated_call_rows
with dated as materialized (select * from dated_call_rows)
select * from dated where year(time_call_start) = 2020
