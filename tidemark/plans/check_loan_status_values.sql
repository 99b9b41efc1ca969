-- Raw loan status values outside the accepted set.
select loan_status as value_field, count(*) as n_records from bank_loans_raw
where loan_status is not null and loan_status not in ('Fully Paid', 'Charged Off')
group by loan_status
