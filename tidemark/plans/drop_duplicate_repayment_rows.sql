-- Repayments without exact copies.
select distinct * from repayments
