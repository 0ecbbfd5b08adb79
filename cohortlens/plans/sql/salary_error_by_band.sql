WITH
actual AS (SELECT *, actual_lpa AS salary_lpa, $fixed_band AS actual_band FROM $predicted_salaries),
served AS (SELECT * REPLACE (greatest(exp(pred_log) - 1, 0) AS salary_lpa) FROM actual)
SELECT
    run_id,
    actual_band,
    count(*) AS n_rows,
    count(*) FILTER (actual_band = $fixed_band) AS n_same_band,
    avg(salary_lpa - actual_lpa) AS mean_error,
    avg(abs(salary_lpa - actual_lpa)) AS mae,
    sqrt(avg(pow(salary_lpa - actual_lpa, 2))) AS rmse
FROM served
GROUP BY run_id, actual_band
