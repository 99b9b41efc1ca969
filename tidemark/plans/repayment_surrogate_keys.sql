-- Hashed key of loan, installment number and due date per repayment row.
select payment_id, md5(
    coalesce(cast(loan_id as varchar), '_dbt_utils_surrogate_key_null_') || '-' ||
    coalesce(cast(installment_no as varchar), '_dbt_utils_surrogate_key_null_') || '-' ||
    coalesce(strftime(due_date, '%Y-%m-%d'), '_dbt_utils_surrogate_key_null_')) as row_key
from repayments
