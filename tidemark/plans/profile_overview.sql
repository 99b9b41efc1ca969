-- Rows, columns and share of NULL cells of the raw loans.
select count(*) as row_count, cast(21 as integer) as column_count,
    cast(count(*) filter (where loan_id is null) + count(*) filter (where customer_id is null) + count(*) filter (where loan_status is null) + count(*) filter (where current_loan_amount is null) + count(*) filter (where term is null) + count(*) filter (where credit_score is null) + count(*) filter (where anual_income is null) + count(*) filter (where years_in_current_job is null) + count(*) filter (where home_ownership is null) + count(*) filter (where purpose is null) + count(*) filter (where monthly_debt is null) + count(*) filter (where years_credit_history is null) + count(*) filter (where months_since_last_delinquent is null) + count(*) filter (where num_open_accounts is null) + count(*) filter (where num_credit_problems is null) + count(*) filter (where current_credit_balance is null) + count(*) filter (where max_open_credit is null) + count(*) filter (where bankruptcies is null) + count(*) filter (where tax_liens is null) + count(*) filter (where loaded_at is null) + count(*) filter (where source_file is null) as bigint) as missing_cells,
    case when count(*) = 0 then null else (count(*) filter (where loan_id is null) + count(*) filter (where customer_id is null) + count(*) filter (where loan_status is null) + count(*) filter (where current_loan_amount is null) + count(*) filter (where term is null) + count(*) filter (where credit_score is null) + count(*) filter (where anual_income is null) + count(*) filter (where years_in_current_job is null) + count(*) filter (where home_ownership is null) + count(*) filter (where purpose is null) + count(*) filter (where monthly_debt is null) + count(*) filter (where years_credit_history is null) + count(*) filter (where months_since_last_delinquent is null) + count(*) filter (where num_open_accounts is null) + count(*) filter (where num_credit_problems is null) + count(*) filter (where current_credit_balance is null) + count(*) filter (where max_open_credit is null) + count(*) filter (where bankruptcies is null) + count(*) filter (where tax_liens is null) + count(*) filter (where loaded_at is null) + count(*) filter (where source_file is null)) / (count(*) * 21.0) end as missing_share
from bank_loans_raw
