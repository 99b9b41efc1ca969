-- Loan and customer pairs on more than one staged row (staging keeps one row per pair).
with staged as (
    select loan_id, customer_id, max(loaded_at) as loaded_at from bank_loans_raw group by all
)
select loan_id, customer_id, count(*) as n_records from staged
group by loan_id, customer_id having count(*) > 1
