-- NULLs, and NULLs or missing-value tokens, per raw column.
select column_name, null_count, null_count::double / n as null_share, missing_count, missing_count::double / n as missing_share
from (select 'loan_id' as column_name, 0 as position, count(*) filter (where loan_id is null) as null_count, count(*) filter (where loan_id is null or loan_id in ('NA', 'n/a')) as missing_count, count(*) as n from bank_loans_raw
    union all select 'customer_id' as column_name, 1 as position, count(*) filter (where customer_id is null) as null_count, count(*) filter (where customer_id is null or customer_id in ('NA', 'n/a')) as missing_count, count(*) as n from bank_loans_raw
    union all select 'loan_status' as column_name, 2 as position, count(*) filter (where loan_status is null) as null_count, count(*) filter (where loan_status is null or loan_status in ('NA', 'n/a')) as missing_count, count(*) as n from bank_loans_raw
    union all select 'current_loan_amount' as column_name, 3 as position, count(*) filter (where current_loan_amount is null) as null_count, count(*) filter (where current_loan_amount is null) as missing_count, count(*) as n from bank_loans_raw
    union all select 'term' as column_name, 4 as position, count(*) filter (where term is null) as null_count, count(*) filter (where term is null or term in ('NA', 'n/a')) as missing_count, count(*) as n from bank_loans_raw
    union all select 'credit_score' as column_name, 5 as position, count(*) filter (where credit_score is null) as null_count, count(*) filter (where credit_score is null) as missing_count, count(*) as n from bank_loans_raw
    union all select 'anual_income' as column_name, 6 as position, count(*) filter (where anual_income is null) as null_count, count(*) filter (where anual_income is null) as missing_count, count(*) as n from bank_loans_raw
    union all select 'years_in_current_job' as column_name, 7 as position, count(*) filter (where years_in_current_job is null) as null_count, count(*) filter (where years_in_current_job is null or years_in_current_job in ('NA', 'n/a')) as missing_count, count(*) as n from bank_loans_raw
    union all select 'home_ownership' as column_name, 8 as position, count(*) filter (where home_ownership is null) as null_count, count(*) filter (where home_ownership is null or home_ownership in ('NA', 'n/a')) as missing_count, count(*) as n from bank_loans_raw
    union all select 'purpose' as column_name, 9 as position, count(*) filter (where purpose is null) as null_count, count(*) filter (where purpose is null or purpose in ('NA', 'n/a')) as missing_count, count(*) as n from bank_loans_raw
    union all select 'monthly_debt' as column_name, 10 as position, count(*) filter (where monthly_debt is null) as null_count, count(*) filter (where monthly_debt is null) as missing_count, count(*) as n from bank_loans_raw
    union all select 'years_credit_history' as column_name, 11 as position, count(*) filter (where years_credit_history is null) as null_count, count(*) filter (where years_credit_history is null) as missing_count, count(*) as n from bank_loans_raw
    union all select 'months_since_last_delinquent' as column_name, 12 as position, count(*) filter (where months_since_last_delinquent is null) as null_count, count(*) filter (where months_since_last_delinquent is null or months_since_last_delinquent in ('NA', 'n/a')) as missing_count, count(*) as n from bank_loans_raw
    union all select 'num_open_accounts' as column_name, 13 as position, count(*) filter (where num_open_accounts is null) as null_count, count(*) filter (where num_open_accounts is null) as missing_count, count(*) as n from bank_loans_raw
    union all select 'num_credit_problems' as column_name, 14 as position, count(*) filter (where num_credit_problems is null) as null_count, count(*) filter (where num_credit_problems is null) as missing_count, count(*) as n from bank_loans_raw
    union all select 'current_credit_balance' as column_name, 15 as position, count(*) filter (where current_credit_balance is null) as null_count, count(*) filter (where current_credit_balance is null) as missing_count, count(*) as n from bank_loans_raw
    union all select 'max_open_credit' as column_name, 16 as position, count(*) filter (where max_open_credit is null) as null_count, count(*) filter (where max_open_credit is null) as missing_count, count(*) as n from bank_loans_raw
    union all select 'bankruptcies' as column_name, 17 as position, count(*) filter (where bankruptcies is null) as null_count, count(*) filter (where bankruptcies is null or bankruptcies in ('NA', 'n/a')) as missing_count, count(*) as n from bank_loans_raw
    union all select 'tax_liens' as column_name, 18 as position, count(*) filter (where tax_liens is null) as null_count, count(*) filter (where tax_liens is null or tax_liens in ('NA', 'n/a')) as missing_count, count(*) as n from bank_loans_raw
    union all select 'loaded_at' as column_name, 19 as position, count(*) filter (where loaded_at is null) as null_count, count(*) filter (where loaded_at is null) as missing_count, count(*) as n from bank_loans_raw
    union all select 'source_file' as column_name, 20 as position, count(*) filter (where source_file is null) as null_count, count(*) filter (where source_file is null or source_file in ('NA', 'n/a')) as missing_count, count(*) as n from bank_loans_raw
) order by position
