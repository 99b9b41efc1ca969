-- Repayment rows whose installment number is not the previous one plus one within the loan.
select loan_id, installment_no, previous_installment_no from (
    select loan_id, installment_no,
        lag(installment_no) over (partition by loan_id order by installment_no) as previous_installment_no
    from repayments
) where previous_installment_no is not null and installment_no <> previous_installment_no + 1
