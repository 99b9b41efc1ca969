-- Pearson correlation per pair of numeric raw columns.
with p as (select 'current_loan_amount' as column_a, 'credit_score' as column_b, 0 as position, regr_count(credit_score, current_loan_amount) as n, regr_sxy(credit_score, current_loan_amount) as sxy, regr_sxx(credit_score, current_loan_amount) as sxx, regr_syy(credit_score, current_loan_amount) as syy from bank_loans_raw
    union all select 'current_loan_amount' as column_a, 'anual_income' as column_b, 1 as position, regr_count(anual_income, current_loan_amount) as n, regr_sxy(anual_income, current_loan_amount) as sxy, regr_sxx(anual_income, current_loan_amount) as sxx, regr_syy(anual_income, current_loan_amount) as syy from bank_loans_raw
    union all select 'current_loan_amount' as column_a, 'monthly_debt' as column_b, 2 as position, regr_count(monthly_debt, current_loan_amount) as n, regr_sxy(monthly_debt, current_loan_amount) as sxy, regr_sxx(monthly_debt, current_loan_amount) as sxx, regr_syy(monthly_debt, current_loan_amount) as syy from bank_loans_raw
    union all select 'current_loan_amount' as column_a, 'years_credit_history' as column_b, 3 as position, regr_count(years_credit_history, current_loan_amount) as n, regr_sxy(years_credit_history, current_loan_amount) as sxy, regr_sxx(years_credit_history, current_loan_amount) as sxx, regr_syy(years_credit_history, current_loan_amount) as syy from bank_loans_raw
    union all select 'current_loan_amount' as column_a, 'num_open_accounts' as column_b, 4 as position, regr_count(num_open_accounts, current_loan_amount) as n, regr_sxy(num_open_accounts, current_loan_amount) as sxy, regr_sxx(num_open_accounts, current_loan_amount) as sxx, regr_syy(num_open_accounts, current_loan_amount) as syy from bank_loans_raw
    union all select 'current_loan_amount' as column_a, 'num_credit_problems' as column_b, 5 as position, regr_count(num_credit_problems, current_loan_amount) as n, regr_sxy(num_credit_problems, current_loan_amount) as sxy, regr_sxx(num_credit_problems, current_loan_amount) as sxx, regr_syy(num_credit_problems, current_loan_amount) as syy from bank_loans_raw
    union all select 'current_loan_amount' as column_a, 'current_credit_balance' as column_b, 6 as position, regr_count(current_credit_balance, current_loan_amount) as n, regr_sxy(current_credit_balance, current_loan_amount) as sxy, regr_sxx(current_credit_balance, current_loan_amount) as sxx, regr_syy(current_credit_balance, current_loan_amount) as syy from bank_loans_raw
    union all select 'current_loan_amount' as column_a, 'max_open_credit' as column_b, 7 as position, regr_count(max_open_credit, current_loan_amount) as n, regr_sxy(max_open_credit, current_loan_amount) as sxy, regr_sxx(max_open_credit, current_loan_amount) as sxx, regr_syy(max_open_credit, current_loan_amount) as syy from bank_loans_raw
    union all select 'credit_score' as column_a, 'anual_income' as column_b, 8 as position, regr_count(anual_income, credit_score) as n, regr_sxy(anual_income, credit_score) as sxy, regr_sxx(anual_income, credit_score) as sxx, regr_syy(anual_income, credit_score) as syy from bank_loans_raw
    union all select 'credit_score' as column_a, 'monthly_debt' as column_b, 9 as position, regr_count(monthly_debt, credit_score) as n, regr_sxy(monthly_debt, credit_score) as sxy, regr_sxx(monthly_debt, credit_score) as sxx, regr_syy(monthly_debt, credit_score) as syy from bank_loans_raw
    union all select 'credit_score' as column_a, 'years_credit_history' as column_b, 10 as position, regr_count(years_credit_history, credit_score) as n, regr_sxy(years_credit_history, credit_score) as sxy, regr_sxx(years_credit_history, credit_score) as sxx, regr_syy(years_credit_history, credit_score) as syy from bank_loans_raw
    union all select 'credit_score' as column_a, 'num_open_accounts' as column_b, 11 as position, regr_count(num_open_accounts, credit_score) as n, regr_sxy(num_open_accounts, credit_score) as sxy, regr_sxx(num_open_accounts, credit_score) as sxx, regr_syy(num_open_accounts, credit_score) as syy from bank_loans_raw
    union all select 'credit_score' as column_a, 'num_credit_problems' as column_b, 12 as position, regr_count(num_credit_problems, credit_score) as n, regr_sxy(num_credit_problems, credit_score) as sxy, regr_sxx(num_credit_problems, credit_score) as sxx, regr_syy(num_credit_problems, credit_score) as syy from bank_loans_raw
    union all select 'credit_score' as column_a, 'current_credit_balance' as column_b, 13 as position, regr_count(current_credit_balance, credit_score) as n, regr_sxy(current_credit_balance, credit_score) as sxy, regr_sxx(current_credit_balance, credit_score) as sxx, regr_syy(current_credit_balance, credit_score) as syy from bank_loans_raw
    union all select 'credit_score' as column_a, 'max_open_credit' as column_b, 14 as position, regr_count(max_open_credit, credit_score) as n, regr_sxy(max_open_credit, credit_score) as sxy, regr_sxx(max_open_credit, credit_score) as sxx, regr_syy(max_open_credit, credit_score) as syy from bank_loans_raw
    union all select 'anual_income' as column_a, 'monthly_debt' as column_b, 15 as position, regr_count(monthly_debt, anual_income) as n, regr_sxy(monthly_debt, anual_income) as sxy, regr_sxx(monthly_debt, anual_income) as sxx, regr_syy(monthly_debt, anual_income) as syy from bank_loans_raw
    union all select 'anual_income' as column_a, 'years_credit_history' as column_b, 16 as position, regr_count(years_credit_history, anual_income) as n, regr_sxy(years_credit_history, anual_income) as sxy, regr_sxx(years_credit_history, anual_income) as sxx, regr_syy(years_credit_history, anual_income) as syy from bank_loans_raw
    union all select 'anual_income' as column_a, 'num_open_accounts' as column_b, 17 as position, regr_count(num_open_accounts, anual_income) as n, regr_sxy(num_open_accounts, anual_income) as sxy, regr_sxx(num_open_accounts, anual_income) as sxx, regr_syy(num_open_accounts, anual_income) as syy from bank_loans_raw
    union all select 'anual_income' as column_a, 'num_credit_problems' as column_b, 18 as position, regr_count(num_credit_problems, anual_income) as n, regr_sxy(num_credit_problems, anual_income) as sxy, regr_sxx(num_credit_problems, anual_income) as sxx, regr_syy(num_credit_problems, anual_income) as syy from bank_loans_raw
    union all select 'anual_income' as column_a, 'current_credit_balance' as column_b, 19 as position, regr_count(current_credit_balance, anual_income) as n, regr_sxy(current_credit_balance, anual_income) as sxy, regr_sxx(current_credit_balance, anual_income) as sxx, regr_syy(current_credit_balance, anual_income) as syy from bank_loans_raw
    union all select 'anual_income' as column_a, 'max_open_credit' as column_b, 20 as position, regr_count(max_open_credit, anual_income) as n, regr_sxy(max_open_credit, anual_income) as sxy, regr_sxx(max_open_credit, anual_income) as sxx, regr_syy(max_open_credit, anual_income) as syy from bank_loans_raw
    union all select 'monthly_debt' as column_a, 'years_credit_history' as column_b, 21 as position, regr_count(years_credit_history, monthly_debt) as n, regr_sxy(years_credit_history, monthly_debt) as sxy, regr_sxx(years_credit_history, monthly_debt) as sxx, regr_syy(years_credit_history, monthly_debt) as syy from bank_loans_raw
    union all select 'monthly_debt' as column_a, 'num_open_accounts' as column_b, 22 as position, regr_count(num_open_accounts, monthly_debt) as n, regr_sxy(num_open_accounts, monthly_debt) as sxy, regr_sxx(num_open_accounts, monthly_debt) as sxx, regr_syy(num_open_accounts, monthly_debt) as syy from bank_loans_raw
    union all select 'monthly_debt' as column_a, 'num_credit_problems' as column_b, 23 as position, regr_count(num_credit_problems, monthly_debt) as n, regr_sxy(num_credit_problems, monthly_debt) as sxy, regr_sxx(num_credit_problems, monthly_debt) as sxx, regr_syy(num_credit_problems, monthly_debt) as syy from bank_loans_raw
    union all select 'monthly_debt' as column_a, 'current_credit_balance' as column_b, 24 as position, regr_count(current_credit_balance, monthly_debt) as n, regr_sxy(current_credit_balance, monthly_debt) as sxy, regr_sxx(current_credit_balance, monthly_debt) as sxx, regr_syy(current_credit_balance, monthly_debt) as syy from bank_loans_raw
    union all select 'monthly_debt' as column_a, 'max_open_credit' as column_b, 25 as position, regr_count(max_open_credit, monthly_debt) as n, regr_sxy(max_open_credit, monthly_debt) as sxy, regr_sxx(max_open_credit, monthly_debt) as sxx, regr_syy(max_open_credit, monthly_debt) as syy from bank_loans_raw
    union all select 'years_credit_history' as column_a, 'num_open_accounts' as column_b, 26 as position, regr_count(num_open_accounts, years_credit_history) as n, regr_sxy(num_open_accounts, years_credit_history) as sxy, regr_sxx(num_open_accounts, years_credit_history) as sxx, regr_syy(num_open_accounts, years_credit_history) as syy from bank_loans_raw
    union all select 'years_credit_history' as column_a, 'num_credit_problems' as column_b, 27 as position, regr_count(num_credit_problems, years_credit_history) as n, regr_sxy(num_credit_problems, years_credit_history) as sxy, regr_sxx(num_credit_problems, years_credit_history) as sxx, regr_syy(num_credit_problems, years_credit_history) as syy from bank_loans_raw
    union all select 'years_credit_history' as column_a, 'current_credit_balance' as column_b, 28 as position, regr_count(current_credit_balance, years_credit_history) as n, regr_sxy(current_credit_balance, years_credit_history) as sxy, regr_sxx(current_credit_balance, years_credit_history) as sxx, regr_syy(current_credit_balance, years_credit_history) as syy from bank_loans_raw
    union all select 'years_credit_history' as column_a, 'max_open_credit' as column_b, 29 as position, regr_count(max_open_credit, years_credit_history) as n, regr_sxy(max_open_credit, years_credit_history) as sxy, regr_sxx(max_open_credit, years_credit_history) as sxx, regr_syy(max_open_credit, years_credit_history) as syy from bank_loans_raw
    union all select 'num_open_accounts' as column_a, 'num_credit_problems' as column_b, 30 as position, regr_count(num_credit_problems, num_open_accounts) as n, regr_sxy(num_credit_problems, num_open_accounts) as sxy, regr_sxx(num_credit_problems, num_open_accounts) as sxx, regr_syy(num_credit_problems, num_open_accounts) as syy from bank_loans_raw
    union all select 'num_open_accounts' as column_a, 'current_credit_balance' as column_b, 31 as position, regr_count(current_credit_balance, num_open_accounts) as n, regr_sxy(current_credit_balance, num_open_accounts) as sxy, regr_sxx(current_credit_balance, num_open_accounts) as sxx, regr_syy(current_credit_balance, num_open_accounts) as syy from bank_loans_raw
    union all select 'num_open_accounts' as column_a, 'max_open_credit' as column_b, 32 as position, regr_count(max_open_credit, num_open_accounts) as n, regr_sxy(max_open_credit, num_open_accounts) as sxy, regr_sxx(max_open_credit, num_open_accounts) as sxx, regr_syy(max_open_credit, num_open_accounts) as syy from bank_loans_raw
    union all select 'num_credit_problems' as column_a, 'current_credit_balance' as column_b, 33 as position, regr_count(current_credit_balance, num_credit_problems) as n, regr_sxy(current_credit_balance, num_credit_problems) as sxy, regr_sxx(current_credit_balance, num_credit_problems) as sxx, regr_syy(current_credit_balance, num_credit_problems) as syy from bank_loans_raw
    union all select 'num_credit_problems' as column_a, 'max_open_credit' as column_b, 34 as position, regr_count(max_open_credit, num_credit_problems) as n, regr_sxy(max_open_credit, num_credit_problems) as sxy, regr_sxx(max_open_credit, num_credit_problems) as sxx, regr_syy(max_open_credit, num_credit_problems) as syy from bank_loans_raw
    union all select 'current_credit_balance' as column_a, 'max_open_credit' as column_b, 35 as position, regr_count(max_open_credit, current_credit_balance) as n, regr_sxy(max_open_credit, current_credit_balance) as sxy, regr_sxx(max_open_credit, current_credit_balance) as sxx, regr_syy(max_open_credit, current_credit_balance) as syy from bank_loans_raw
)
select column_a, column_b, cast(n as bigint) as n_pairs,
    case when n >= 2 and sxx > 0 and syy > 0 then sxy / sqrt(sxx * syy) end as correlation
from p order by position
