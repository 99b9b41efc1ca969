-- Payment ids on more than one repayment row.
select payment_id, count(*) as n_records from repayments
where payment_id is not null group by payment_id having count(*) > 1
