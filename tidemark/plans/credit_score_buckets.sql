-- Raw rows per credit score band (0 below 300, 12 at or above 850).
select cast(case when credit_score < 300 then 0 when credit_score >= 850 then 12
                 else floor((credit_score - 300) / 50) + 1 end as integer) as bucket,
    count(*) as row_count
from bank_loans_raw where credit_score is not null group by 1
