-- NULL-safe ratios per raw loan row.
select loan_id, customer_id, source_file,
    case when anual_income = 0 then null else 12 * monthly_debt / anual_income end as debt_to_income,
    cast(coalesce(current_loan_amount, 0) + coalesce(current_credit_balance, 0) as bigint) as total_exposure,
    cast(coalesce(max_open_credit, 0) - coalesce(current_credit_balance, 0) as bigint) as credit_headroom
from bank_loans_raw
