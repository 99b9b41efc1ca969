-- Tables matching '%_loans%' (bank_loans_raw, legacy_loans) stacked by column name.
select 'bank_loans_raw' as _source_relation, loan_id, customer_id, loan_status, current_loan_amount, term,
    cast(credit_score as varchar) as credit_score, anual_income, years_in_current_job, home_ownership, purpose,
    monthly_debt, years_credit_history, months_since_last_delinquent, num_open_accounts, num_credit_problems,
    current_credit_balance, max_open_credit, bankruptcies, tax_liens, loaded_at, source_file,
    cast(null as integer) as term_months, cast(null as double) as annual_income, cast(null as varchar) as branch_code,
    cast(null as timestamp) as exported_at
from bank_loans_raw
union all
select 'legacy_loans', loan_id, customer_id, loan_status, cast(current_loan_amount as bigint), null,
    credit_score, null, null, null, purpose, null, null, null, null, null, null, null, null, null, null, null,
    term_months, annual_income, branch_code, exported_at
from legacy_loans
