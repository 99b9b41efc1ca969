-- Great-circle distance from applicant to branch, in miles and kilometres.
with d as (
    select a.application_id, a.branch_id,
        2 * 3961 * asin(sqrt(pow(sin(radians(b.lat - a.applicant_lat) / 2), 2)
            + cos(radians(a.applicant_lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.applicant_lon) / 2), 2)))
            as distance_mi
    from loan_applications a join branches b on a.branch_id = b.branch_id
    where a.applicant_lat between -90 and 90 and a.applicant_lon between -180 and 180
      and b.lat between -90 and 90 and b.lon between -180 and 180
)
select application_id, branch_id, distance_mi, distance_mi * 1.60934 as distance_km from d
