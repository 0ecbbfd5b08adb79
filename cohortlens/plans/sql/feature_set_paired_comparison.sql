WITH
latest AS (
    SELECT * FROM tracked_runs
    WHERE run_status = 'FINISHED' AND experiment = 'classification_experiment'
    QUALIFY row_number() OVER (PARTITION BY job_id, model_name, feature_set ORDER BY started_at DESC, run_id DESC) = 1
),
answers AS (SELECT *, y_true = y_pred AS is_right FROM latest JOIN $predicted_classes USING (run_id))
SELECT
    job_id,
    model_name,
    original.run_id AS original_run_id,
    engineered.run_id AS engineered_run_id,
    count(*) FILTER (original.is_right AND engineered.is_right) AS both_right,
    count(*) FILTER (original.is_right AND NOT engineered.is_right) AS only_original_right,
    count(*) FILTER (NOT original.is_right AND engineered.is_right) AS only_engineered_right,
    count(*) FILTER (NOT original.is_right AND NOT engineered.is_right) AS both_wrong,
    (only_engineered_right - only_original_right) / count(*) AS accuracy_gain
FROM answers AS original JOIN answers AS engineered USING (job_id, model_name, student_id)
WHERE original.feature_set = 'original_features' AND engineered.feature_set = 'with_feature_engineering'
GROUP BY job_id, model_name, original.run_id, engineered.run_id
