-- The ten most frequent raw purpose values.
select cast(row_number() over (order by row_count desc, purpose asc nulls last) as integer) as position, purpose, row_count
from (select purpose, count(*) as row_count from bank_loans_raw group by purpose)
order by row_count desc, purpose asc nulls last
limit 10
