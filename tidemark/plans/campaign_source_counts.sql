-- Applications, funded applications and requested total per marketing source.
select nullif(split_part(split_part(landing_url, 'utm_source=', 2), '&', 1), '') as utm_source,
    count(*) as applications, count(loan_id) as funded, cast(sum(requested_amount) as bigint) as requested_total
from loan_applications group by 1
