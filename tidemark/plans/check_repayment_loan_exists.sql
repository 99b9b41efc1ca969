-- Paid repayment rows whose loan id matches no raw loan with a status.
select r.loan_id as id
from repayments r
where r.paid_at is not null and r.loan_id is not null
  and not exists (select 1 from bank_loans_raw b where b.loan_status is not null and b.loan_id = r.loan_id)
