-- Latest version of each payment, empty ids as NULL, channel as a trimmed lower-case token.
with cleaned as (
    select payment_id, nullif(loan_id, '') as loan_id, nullif(customer_id, '') as customer_id, installment_no,
        due_date, paid_at, amount_due, amount_paid, nullif(channel, '') as channel, recorded_at
    from repayments
),
latest as (
    select * exclude (rn) from (
        select *, row_number() over (
            partition by payment_id
            order by recorded_at desc nulls last, loan_id asc nulls last, customer_id asc nulls last,
                installment_no asc nulls last, due_date asc nulls last, paid_at asc nulls last,
                amount_due asc nulls last, amount_paid asc nulls last, channel asc nulls last) as rn
        from cleaned
    ) where rn = 1
)
select payment_id, loan_id, customer_id, installment_no, due_date, paid_at, amount_due, amount_paid,
    nullif(lower(trim(channel)), '') as channel, recorded_at
from latest
