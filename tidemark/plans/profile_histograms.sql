-- Ten-bin equal-width histograms per numeric raw column.
with long as (select 'current_loan_amount' as column_name, 0 as position, cast(current_loan_amount as double) as v from bank_loans_raw where current_loan_amount is not null
    union all select 'credit_score' as column_name, 1 as position, cast(credit_score as double) as v from bank_loans_raw where credit_score is not null
    union all select 'anual_income' as column_name, 2 as position, cast(anual_income as double) as v from bank_loans_raw where anual_income is not null
    union all select 'monthly_debt' as column_name, 3 as position, cast(monthly_debt as double) as v from bank_loans_raw where monthly_debt is not null
    union all select 'years_credit_history' as column_name, 4 as position, cast(years_credit_history as double) as v from bank_loans_raw where years_credit_history is not null
    union all select 'num_open_accounts' as column_name, 5 as position, cast(num_open_accounts as double) as v from bank_loans_raw where num_open_accounts is not null
    union all select 'num_credit_problems' as column_name, 6 as position, cast(num_credit_problems as double) as v from bank_loans_raw where num_credit_problems is not null
    union all select 'current_credit_balance' as column_name, 7 as position, cast(current_credit_balance as double) as v from bank_loans_raw where current_credit_balance is not null
    union all select 'max_open_credit' as column_name, 8 as position, cast(max_open_credit as double) as v from bank_loans_raw where max_open_credit is not null
),
b as (select column_name, position, min(v) as lo, max(v) as hi, (max(v) - min(v)) / 10 as w from long group by 1, 2),
binned as (
    select l.column_name, case when b.w = 0 then 1 else least(cast(floor((l.v - b.lo) / b.w) as integer) + 1, 10) end as bin
    from long l join b using (column_name)
),
counts as (select column_name, bin, count(*) as row_count from binned group by 1, 2),
grid as (
    select column_name, position, cast(i as integer) as bin,
        lo + (i - 1) * w as lower, lo + i * w as upper
    from b, range(1, 11) t(i) where w > 0 or i = 1
)
select g.column_name, g.bin, g.lower, g.upper, coalesce(c.row_count, 0) as row_count
from grid g left join counts c using (column_name, bin) order by g.position, g.bin
