-- Empty strings become NULL in every string column of the repayments.
select payment_id, nullif(loan_id, '') as loan_id, nullif(customer_id, '') as customer_id, installment_no, due_date,
    paid_at, amount_due, amount_paid, nullif(channel, '') as channel, recorded_at
from repayments
