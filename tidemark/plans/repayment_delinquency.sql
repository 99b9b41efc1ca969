-- Late and unpaid payments per loan over the latest payment versions.
with latest as (
    select * exclude (rn) from (
        select *, row_number() over (
            partition by payment_id
            order by recorded_at desc nulls last, loan_id asc nulls last, customer_id asc nulls last,
                installment_no asc nulls last, due_date asc nulls last, paid_at asc nulls last,
                amount_due asc nulls last, amount_paid asc nulls last, channel asc nulls last) as rn
        from repayments
    ) where rn = 1
)
select loan_id, count(*) as payments,
    count(*) filter (where cast(paid_at as date) > due_date) as late,
    count(*) filter (where paid_at is null) as unpaid,
    cast(max(date_diff('day', due_date, cast(paid_at as date))) filter (where cast(paid_at as date) > due_date) as integer)
        as max_days_late
from latest where loan_id is not null group by loan_id
