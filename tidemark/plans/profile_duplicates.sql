-- Duplicated raw records on the business columns.
with p as (select count(*) as n from bank_loans_raw group by loan_id, customer_id, loan_status, current_loan_amount, term, credit_score, anual_income, years_in_current_job, home_ownership, purpose, monthly_debt, years_credit_history, months_since_last_delinquent, num_open_accounts, num_credit_problems, current_credit_balance, max_open_credit, bankruptcies, tax_liens)
select count(*) filter (where n > 1) as duplicate_patterns, cast(coalesce(sum(n - 1), 0) as bigint) as surplus_rows,
    cast(coalesce(sum(n) filter (where n > 1), 0) as bigint) as duplicated_rows
from p
