WITH
classifiers AS (SELECT run_id, count(*) AS n_rows, $confusion_metrics FROM $predicted_classes GROUP BY run_id),
scores AS (
    SELECT run_id, 'classification_experiment' AS experiment, n_rows, 'f1_class_1' AS metric_name,
        f1_class_1 AS metric_value
    FROM classifiers
    UNION ALL
    SELECT run_id, 'regression_experiment', count(*), 'rmse', sqrt(avg(error * error))
    FROM $predicted_salaries GROUP BY run_id
)
SELECT
    run_id,
    job_id,
    experiment,
    n_rows,
    metric_name,
    metric_value,
    row_number() OVER (
        PARTITION BY job_id, experiment
        ORDER BY if(metric_name = 'rmse', 1, -1) * round(metric_value, 9), started_at, run_id
    )::INT AS run_rank
FROM tracked_runs JOIN scores USING (run_id, experiment)
WHERE run_status = 'FINISHED'
