SELECT
    run_id,
    count(*) AS n_rows,
    avg(abs(error)) AS mae,
    avg(error * error) AS mse,
    sqrt(mse) AS rmse,
    if(min(actual_lpa) < max(actual_lpa), 1 - mse / var_pop(actual_lpa), NULL) AS r2
FROM $predicted_salaries
GROUP BY run_id
