-- Purpose values above one percent of the non-NULL rows (exact counts).
select purpose, count(*) as approx_count from bank_loans_raw where purpose is not null group by purpose
having count(*) > 0.01 * (select count(*) from bank_loans_raw where purpose is not null)
