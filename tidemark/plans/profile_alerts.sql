-- Drop / remove-rows / impute / dominant-value alerts per raw business column.
with long as (select 'loan_id' as column_name, 0 as position, cast(loan_id as varchar) as value from bank_loans_raw
    union all select 'customer_id' as column_name, 1 as position, cast(customer_id as varchar) as value from bank_loans_raw
    union all select 'loan_status' as column_name, 2 as position, cast(loan_status as varchar) as value from bank_loans_raw
    union all select 'current_loan_amount' as column_name, 3 as position, cast(current_loan_amount as varchar) as value from bank_loans_raw
    union all select 'term' as column_name, 4 as position, cast(term as varchar) as value from bank_loans_raw
    union all select 'credit_score' as column_name, 5 as position, cast(credit_score as varchar) as value from bank_loans_raw
    union all select 'anual_income' as column_name, 6 as position, cast(anual_income as varchar) as value from bank_loans_raw
    union all select 'years_in_current_job' as column_name, 7 as position, cast(years_in_current_job as varchar) as value from bank_loans_raw
    union all select 'home_ownership' as column_name, 8 as position, cast(home_ownership as varchar) as value from bank_loans_raw
    union all select 'purpose' as column_name, 9 as position, cast(purpose as varchar) as value from bank_loans_raw
    union all select 'monthly_debt' as column_name, 10 as position, cast(monthly_debt as varchar) as value from bank_loans_raw
    union all select 'years_credit_history' as column_name, 11 as position, cast(years_credit_history as varchar) as value from bank_loans_raw
    union all select 'months_since_last_delinquent' as column_name, 12 as position, cast(months_since_last_delinquent as varchar) as value from bank_loans_raw
    union all select 'num_open_accounts' as column_name, 13 as position, cast(num_open_accounts as varchar) as value from bank_loans_raw
    union all select 'num_credit_problems' as column_name, 14 as position, cast(num_credit_problems as varchar) as value from bank_loans_raw
    union all select 'current_credit_balance' as column_name, 15 as position, cast(current_credit_balance as varchar) as value from bank_loans_raw
    union all select 'max_open_credit' as column_name, 16 as position, cast(max_open_credit as varchar) as value from bank_loans_raw
    union all select 'bankruptcies' as column_name, 17 as position, cast(bankruptcies as varchar) as value from bank_loans_raw
    union all select 'tax_liens' as column_name, 18 as position, cast(tax_liens as varchar) as value from bank_loans_raw
),
stats as (
    select column_name, position,
        count(*) filter (where value is null or value in ('NA', 'n/a'))::double / count(*) as missing_share
    from long group by 1, 2
),
tops as (
    select column_name, max(n)::double / (select count(*) from bank_loans_raw) as top_share from (
        select column_name, value, count(*) as n from long
        where value is not null and value not in ('NA', 'n/a') group by 1, 2) group by 1
),
s as (select stats.column_name, stats.position, missing_share, coalesce(top_share, 0.0) as top_share
      from stats left join tops using (column_name)),
alerts as (
    select column_name, position, 'drop_column' as alert, missing_share, top_share from s where missing_share > 0.5
    union all select column_name, position, 'drop_rows', missing_share, top_share from s
        where missing_share > 0 and missing_share < 0.01
    union all select column_name, position, 'impute', missing_share, top_share from s
        where missing_share >= 0.01 and missing_share <= 0.5
    union all select column_name, position, 'dominant_value', missing_share, top_share from s where top_share > 0.5
)
select column_name, alert, missing_share, top_share from alerts order by position, alert
