-- uses: dated_disposition_rows
with dated as materialized (select * from dated_disposition_rows)
select * from dated where year(time_disposition_made) = 2020
