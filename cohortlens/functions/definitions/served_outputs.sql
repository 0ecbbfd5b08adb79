(
    SELECT
        id,
        max(model_output) FILTER (model_key = 'best_classification') AS p_placed,
        if(p_placed > 0.5, 'Placed', 'Not Placed') AS placement_label,
        max(model_output) FILTER (model_key = 'best_regression') AS pred_log,
        greatest(exp(pred_log) - 1, 0) AS salary_lpa
    FROM $model_outputs
    GROUP BY id
)
