-- Each loan's status valid on 2024-06-30.
select loan_id, customer_id, status, valid_from from (
    select *, row_number() over (partition by loan_id
        order by valid_from desc, status asc nulls last, customer_id asc nulls last) as rn
    from loan_status_history
    where valid_from is not null and valid_from <= date '2024-06-30'
      and (valid_to is null or date '2024-06-30' < valid_to)
) where rn = 1
