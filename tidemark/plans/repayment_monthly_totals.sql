-- Rows and amount paid per due month and channel.
select cast(date_trunc('month', due_date) as date) as due_month, channel, count(*) as payments,
    sum(amount_paid) as amount_paid_sum
from repayments group by 1, 2
