(
    -- "metric" maps each metric's name to its current value; "loss" is lowest for the best run.
    SELECT
        *,
        if(experiment = 'classification_experiment', metric['f1_class_1'], metric['rmse']) AS test_score,
        if(experiment = 'classification_experiment', -test_score, test_score) AS loss
    FROM tracked_runs
    LEFT JOIN (
        SELECT run_id, map_from_entries(list((metric_name, metric_value))) AS metric FROM $current_metrics GROUP BY 1
    ) USING (run_id)
    WHERE run_status = 'FINISHED' AND experiment IN ('classification_experiment', 'regression_experiment')
)
