-- Exact summary statistics per numeric raw column.
with long as (select 'current_loan_amount' as column_name, 0 as position, cast(current_loan_amount as double) as v from bank_loans_raw
    union all select 'credit_score' as column_name, 1 as position, cast(credit_score as double) as v from bank_loans_raw
    union all select 'anual_income' as column_name, 2 as position, cast(anual_income as double) as v from bank_loans_raw
    union all select 'monthly_debt' as column_name, 3 as position, cast(monthly_debt as double) as v from bank_loans_raw
    union all select 'years_credit_history' as column_name, 4 as position, cast(years_credit_history as double) as v from bank_loans_raw
    union all select 'num_open_accounts' as column_name, 5 as position, cast(num_open_accounts as double) as v from bank_loans_raw
    union all select 'num_credit_problems' as column_name, 6 as position, cast(num_credit_problems as double) as v from bank_loans_raw
    union all select 'current_credit_balance' as column_name, 7 as position, cast(current_credit_balance as double) as v from bank_loans_raw
    union all select 'max_open_credit' as column_name, 8 as position, cast(max_open_credit as double) as v from bank_loans_raw
),
vals as (select * from long where v is not null),
basic as (
    select column_name, position, count(*) as n, min(v) as min, max(v) as max, avg(v) as mean,
        case when count(*) >= 2 then stddev_samp(v) end as stddev, count(*) filter (where v = 0) as zeros
    from vals group by 1, 2
),
counts as (select column_name, v, count(*) as c from vals group by 1, 2),
cum as (select column_name, v, sum(c) over (partition by column_name order by v) as cum,
               sum(c) over (partition by column_name) as total from counts),
q as (
    select column_name,
        min(v) filter (where cum >= 0.25 * total) as p25,
        min(v) filter (where cum >= 0.5 * total) as p50,
        min(v) filter (where cum >= 0.75 * total) as p75
    from cum group by 1
)
select b.column_name, b.n, b.min, b.max, b.mean, b.stddev, q.p25, q.p50, q.p75, b.zeros
from basic b left join q using (column_name) order by b.position
