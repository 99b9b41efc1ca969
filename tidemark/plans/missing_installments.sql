-- Installment numbers absent between each loan's first and last installment.
with present as (select distinct loan_id, installment_no from repayments where loan_id is not null),
ranges as (select loan_id, min(installment_no) as lo, max(installment_no) as hi from present group by loan_id),
expected as (select loan_id, cast(unnest(range(lo, hi + 1)) as integer) as installment_no from ranges)
select loan_id, installment_no from expected
except
select loan_id, installment_no from present
