-- Is (loan_id, customer_id) a key of the raw loans?
with v as (select loan_id, customer_id, count(*) as n from bank_loans_raw group by loan_id, customer_id, loan_status, current_loan_amount, term, credit_score, anual_income, years_in_current_job, home_ownership, purpose, monthly_debt, years_credit_history, months_since_last_delinquent, num_open_accounts, num_credit_problems, current_credit_balance, max_open_credit, bankruptcies, tax_liens),
k as (select loan_id, customer_id, sum(n) as rows, count(*) as variants from v group by loan_id, customer_id)
select cast(coalesce(sum(rows), 0) as bigint) as rows, count(*) as distinct_keys,
    cast(coalesce(sum(rows) filter (where loan_id is null or customer_id is null), 0) as bigint) as null_key_rows,
    count(*) filter (where rows > 1) as repeated_keys, count(*) filter (where variants > 1) as conflicting_keys
from k
