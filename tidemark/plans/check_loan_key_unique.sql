-- (loan_id, customer_id) pairs on more than one raw row.
select loan_id, customer_id, count(*) as n_records from bank_loans_raw
group by loan_id, customer_id having count(*) > 1
