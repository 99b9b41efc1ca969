-- Raw loans without the audit columns, each column prefixed raw_.
select loan_id as raw_loan_id, customer_id as raw_customer_id, loan_status as raw_loan_status, current_loan_amount as raw_current_loan_amount, term as raw_term, credit_score as raw_credit_score, anual_income as raw_anual_income, years_in_current_job as raw_years_in_current_job, home_ownership as raw_home_ownership, purpose as raw_purpose, monthly_debt as raw_monthly_debt, years_credit_history as raw_years_credit_history, months_since_last_delinquent as raw_months_since_last_delinquent, num_open_accounts as raw_num_open_accounts, num_credit_problems as raw_num_credit_problems, current_credit_balance as raw_current_credit_balance, max_open_credit as raw_max_open_credit, bankruptcies as raw_bankruptcies, tax_liens as raw_tax_liens from bank_loans_raw
