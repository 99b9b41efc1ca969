-- Host, path and utm_source of each landing URL.
with s as (
    select application_id, landing_url,
        replace(replace(replace(landing_url, 'android-app://', ''), 'http://', ''), 'https://', '') as for_host,
        replace(replace(landing_url, 'http://', ''), 'https://', '') as for_path
    from loan_applications where landing_url is not null
)
select application_id,
    split_part(split_part(for_host, '/', 1), '?', 1) as url_host,
    case when position('/' in for_path) > 0 then split_part(substr(for_path, position('/' in for_path) + 1), '?', 1)
         when position('?' in for_path) > 0 then ''
         else for_path end as url_path,
    nullif(split_part(split_part(landing_url, 'utm_source=', 2), '&', 1), '') as utm_source
from s
