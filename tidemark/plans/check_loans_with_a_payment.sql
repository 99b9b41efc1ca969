-- Loans without any recorded payment time.
select loan_id, count(paid_at) as paid_count from repayments group by loan_id having count(paid_at) = 0
