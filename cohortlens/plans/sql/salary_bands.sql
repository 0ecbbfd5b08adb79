WITH salaries AS (
    SELECT DISTINCT run_id, student_id, greatest(exp(pred_log) - 1, 0) AS salary_lpa
    FROM salary_predictions
    WHERE pred_log BETWEEN -20 AND 20 AND isfinite(pred_log)
)
SELECT *, $fixed_band AS fixed_band, $dataset_band AS dataset_band FROM salaries
