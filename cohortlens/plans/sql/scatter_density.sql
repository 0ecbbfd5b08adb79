SELECT
    floor(cgpa * 4)::INT AS cgpa_cell,
    floor(technical_skill_score / 2)::INT AS skill_cell,
    count(*) FILTER (placement_status = 1) AS n_placed,
    count(*) FILTER (placement_status = 0) AS n_not_placed
FROM students
WHERE cgpa BETWEEN 0 AND 10 AND technical_skill_score BETWEEN 0 AND 100 AND placement_status IN (0, 1)
    AND isfinite(cgpa + technical_skill_score)
GROUP BY ALL
