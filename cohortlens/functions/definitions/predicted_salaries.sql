(
    SELECT DISTINCT *, exp(pred_log) - 1 - actual_lpa AS error FROM salary_predictions
    WHERE isfinite(actual_lpa) AND actual_lpa > 0 AND pred_log BETWEEN -20 AND 20 AND isfinite(pred_log)
)
