-- Per customer: staged loans, charged-off loans, placeholder amounts, total of other known amounts.
with cleaned as (
    select
        loan_id, customer_id, loan_status, current_loan_amount, term, credit_score, anual_income,
        nullif(years_in_current_job, 'n/a') as years_in_current_job,
        case when home_ownership = 'HaveMortgage' then 'Home Mortgage' else home_ownership end as home_ownership,
        case when purpose is null then null else array_to_string(list_transform(
            string_split(regexp_replace(lower(purpose), '[^a-z0-9 ]', ' ', 'g'), ' '),
            lambda w: upper(w[1]) || lower(w[2:])), ' ') end as purpose,
        monthly_debt, years_credit_history,
        cast(nullif(months_since_last_delinquent, 'NA') as bigint) as months_since_last_delinquent,
        num_open_accounts, num_credit_problems, current_credit_balance, max_open_credit,
        cast(nullif(bankruptcies, 'NA') as bigint) as bankruptcies,
        cast(nullif(tax_liens, 'NA') as bigint) as tax_liens,
        loaded_at, source_file
    from bank_loans_raw
),
scored as (
    -- list_count skips missing values
    select *, list_count([
        loan_id::varchar, customer_id::varchar, loan_status::varchar, current_loan_amount::varchar,
        term::varchar, credit_score::varchar, anual_income::varchar, years_in_current_job::varchar,
        home_ownership::varchar, purpose::varchar, monthly_debt::varchar, years_credit_history::varchar,
        months_since_last_delinquent::varchar, num_open_accounts::varchar, num_credit_problems::varchar, current_credit_balance::varchar,
        max_open_credit::varchar, bankruptcies::varchar, tax_liens::varchar
    ])::bigint as completeness_score
    from cleaned
),
staged as (
    select * exclude (rn) from (
        select *, row_number() over (
            partition by loan_id, customer_id
            order by loaded_at desc nulls last, completeness_score desc, loan_id asc nulls last, customer_id asc nulls last, loan_status asc nulls last, current_loan_amount asc nulls last, term asc nulls last, credit_score asc nulls last, anual_income asc nulls last, years_in_current_job asc nulls last, home_ownership asc nulls last, purpose asc nulls last, monthly_debt asc nulls last, years_credit_history asc nulls last, months_since_last_delinquent asc nulls last, num_open_accounts asc nulls last, num_credit_problems asc nulls last, current_credit_balance asc nulls last, max_open_credit asc nulls last, bankruptcies asc nulls last, tax_liens asc nulls last, source_file asc nulls last) as rn
        from scored
    ) where rn = 1
)
select customer_id, count(*) as loans,
    count(*) filter (where loan_status = 'Charged Off') as charged_off,
    count(*) filter (where current_loan_amount = 99999999) as placeholder_amounts,
    cast(coalesce(sum(current_loan_amount) filter (where current_loan_amount <> 99999999), 0) as bigint) as total_amount
from staged group by customer_id
