-- uses: collect_outcomes
select row_number() over (order by run_id desc)::int as run_sequence, run_id, count(*) as count_records
from (select (month(date_outcome) + 1) // 2 * 10 as run_id from collect_outcomes)
group by run_id
qualify run_sequence <= 5
