-- Raw purpose spellings with their cleaned labels and row counts.
select purpose,
    case when purpose is null then null else array_to_string(list_transform(
        string_split(regexp_replace(lower(purpose), '[^a-z0-9 ]', ' ', 'g'), ' '),
        lambda w: upper(w[1]) || lower(w[2:])), ' ') end as clean_purpose,
    count(*) as row_count
from bank_loans_raw group by purpose
