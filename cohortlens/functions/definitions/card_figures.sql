count(*) AS total_records,
count(*) FILTER (placement_status = 1) AS n_placed,
count(*) FILTER (placement_status = 0) AS n_not_placed,
100 * avg(placement_status) FILTER (placement_status IN (0, 1)) AS placement_rate_pct,
avg(salary_package_lpa) FILTER (isfinite(salary_package_lpa)) AS avg_salary_overall,
if(n_placed = 0, 0, avg(salary_package_lpa) FILTER (placement_status = 1 AND isfinite(salary_package_lpa)))
    AS avg_salary_placed
