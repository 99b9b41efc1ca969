-- Status ranges that are inverted, empty, incomplete or overlap the next range of the loan.
with bounds as (
    select loan_id, valid_from as lower_bound, coalesce(valid_to, date '9999-12-31') as upper_bound
    from loan_status_history
),
ordered as (
    select *,
        lead(lower_bound) over w as next_lower_bound,
        lead(1) over w is null as is_last_record
    from bounds
    window w as (partition by loan_id order by lower_bound nulls last, upper_bound nulls last)
),
checked as (
    select *,
        coalesce(lower_bound < upper_bound, false) as lower_bound_less_than_upper_bound,
        coalesce(upper_bound <= next_lower_bound, is_last_record, false)
            as upper_bound_less_than_or_equal_next_lower_bound
    from ordered
)
select * from checked
where not lower_bound_less_than_upper_bound or not upper_bound_less_than_or_equal_next_lower_bound
