-- Staged rows against distinct raw keys; one row only when they differ.
with staged as (
    select loan_id, customer_id, max(loaded_at) as loaded_at from bank_loans_raw group by all
),
counts as (
    select (select count(*) from staged) as count_a,
           (select count(*) from (select distinct loan_id, customer_id from bank_loans_raw)) as count_b
)
select count_a, count_b, abs(count_a - count_b) as diff from counts where count_a <> count_b
