SELECT * EXCLUDE (n_not_placed, q), q[1] AS salary_q1, q[2] AS salary_median, q[3] AS salary_q3
FROM (
    SELECT
        campus_id,
        $card_figures,
        quantile_cont(salary_package_lpa, [0.25, 0.5, 0.75])
            FILTER (placement_status = 1 AND isfinite(salary_package_lpa)) AS q
    FROM students
    GROUP BY campus_id
)
