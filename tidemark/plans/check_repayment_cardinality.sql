-- (loan_id, num_rows) pairs present in only one of repayments and the status history.
with a as (select loan_id, count(*) as num_rows from repayments group by loan_id),
     b as (select loan_id, count(*) as num_rows from loan_status_history group by loan_id)
(select * from a except select * from b)
union all
(select * from b except select * from a)
