-- Distinct (loan_id, customer_id, loan_status) found on one side only.
(select loan_id, customer_id, loan_status, 'a_minus_b' as which_diff from
    (select loan_id, customer_id, loan_status from legacy_loans
     except select loan_id, customer_id, loan_status from bank_loans_raw))
union all
(select loan_id, customer_id, loan_status, 'b_minus_a' as which_diff from
    (select loan_id, customer_id, loan_status from bank_loans_raw
     except select loan_id, customer_id, loan_status from legacy_loans))
