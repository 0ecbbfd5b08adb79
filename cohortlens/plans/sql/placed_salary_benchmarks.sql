WITH segmented AS (
    SELECT
        salary,
        'all' AS "all",
        if(gender IN ('Female', 'Male'), gender, 'Unknown') AS gender,
        if(extracurricular_activities IN ('No', 'Yes'), extracurricular_activities, 'Unknown')
            AS extracurricular_activities
    FROM $placed_salaries
)
SELECT
    segment_by,
    segment_value,
    count(*) AS n_salaries,
    avg(salary) AS salary_mean,
    quantile_cont(salary, 0.25) AS salary_q1,
    quantile_cont(salary, 0.5) AS salary_median,
    quantile_cont(salary, 0.75) AS salary_q3
FROM (UNPIVOT segmented ON "all", gender, extracurricular_activities INTO NAME segment_by VALUE segment_value)
GROUP BY ALL
