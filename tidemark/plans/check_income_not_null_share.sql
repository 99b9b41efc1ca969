-- Load files whose share of rows with a known income is outside 0.85..1.
select source_file, not_null_proportion from (
    select source_file, count(anual_income)::double / count(*) as not_null_proportion
    from bank_loans_raw group by source_file
) where not_null_proportion < 0.85 or not_null_proportion > 1
