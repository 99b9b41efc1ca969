-- One row per raw row and business attribute, value as text.
select loan_id, customer_id, loaded_at, source_file, 'loan_status' as field_name, cast(loan_status as varchar) as value from bank_loans_raw
union all select loan_id, customer_id, loaded_at, source_file, 'current_loan_amount' as field_name, cast(current_loan_amount as varchar) as value from bank_loans_raw
union all select loan_id, customer_id, loaded_at, source_file, 'term' as field_name, cast(term as varchar) as value from bank_loans_raw
union all select loan_id, customer_id, loaded_at, source_file, 'credit_score' as field_name, cast(credit_score as varchar) as value from bank_loans_raw
union all select loan_id, customer_id, loaded_at, source_file, 'anual_income' as field_name, cast(anual_income as varchar) as value from bank_loans_raw
union all select loan_id, customer_id, loaded_at, source_file, 'years_in_current_job' as field_name, cast(years_in_current_job as varchar) as value from bank_loans_raw
union all select loan_id, customer_id, loaded_at, source_file, 'home_ownership' as field_name, cast(home_ownership as varchar) as value from bank_loans_raw
union all select loan_id, customer_id, loaded_at, source_file, 'purpose' as field_name, cast(purpose as varchar) as value from bank_loans_raw
union all select loan_id, customer_id, loaded_at, source_file, 'monthly_debt' as field_name, cast(monthly_debt as varchar) as value from bank_loans_raw
union all select loan_id, customer_id, loaded_at, source_file, 'years_credit_history' as field_name, cast(years_credit_history as varchar) as value from bank_loans_raw
union all select loan_id, customer_id, loaded_at, source_file, 'months_since_last_delinquent' as field_name, cast(months_since_last_delinquent as varchar) as value from bank_loans_raw
union all select loan_id, customer_id, loaded_at, source_file, 'num_open_accounts' as field_name, cast(num_open_accounts as varchar) as value from bank_loans_raw
union all select loan_id, customer_id, loaded_at, source_file, 'num_credit_problems' as field_name, cast(num_credit_problems as varchar) as value from bank_loans_raw
union all select loan_id, customer_id, loaded_at, source_file, 'current_credit_balance' as field_name, cast(current_credit_balance as varchar) as value from bank_loans_raw
union all select loan_id, customer_id, loaded_at, source_file, 'max_open_credit' as field_name, cast(max_open_credit as varchar) as value from bank_loans_raw
union all select loan_id, customer_id, loaded_at, source_file, 'bankruptcies' as field_name, cast(bankruptcies as varchar) as value from bank_loans_raw
union all select loan_id, customer_id, loaded_at, source_file, 'tax_liens' as field_name, cast(tax_liens as varchar) as value from bank_loans_raw
