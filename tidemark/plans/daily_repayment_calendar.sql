-- Every day of 2024 with payments due, payments made and amount paid.
with latest as (
    select * exclude (rn) from (
        select *, row_number() over (
            partition by payment_id
            order by recorded_at desc nulls last, loan_id asc nulls last, customer_id asc nulls last,
                installment_no asc nulls last, due_date asc nulls last, paid_at asc nulls last,
                amount_due asc nulls last, amount_paid asc nulls last, channel asc nulls last) as rn
        from repayments
    ) where rn = 1
),
days as (select cast(d as date) as date_day from range(date '2024-01-01', date '2025-01-01', interval 1 day) t(d)),
due as (select due_date as date_day, count(*) as n from latest
        where due_date >= date '2024-01-01' and due_date < date '2025-01-01' group by 1),
paid as (select cast(paid_at as date) as date_day, count(*) as n, sum(amount_paid) as amount from latest
         where cast(paid_at as date) >= date '2024-01-01' and cast(paid_at as date) < date '2025-01-01' group by 1)
select days.date_day, coalesce(due.n, 0) as due_payments, coalesce(paid.n, 0) as paid_payments,
    coalesce(paid.amount, 0.0) as amount_paid
from days left join due using (date_day) left join paid using (date_day)
