-- Repayment rows where amount_paid >= 0 is false.
select * from repayments where not (amount_paid >= 0)
