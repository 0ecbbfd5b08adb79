SELECT
    job_id,
    experiment,
    run_id AS best_run_id,
    model_name AS best_model,
    feature_set AS best_feature_set,
    tuning_method AS best_tuning_method,
    model_path,
    if(classifies, metric['f1_class_1'], NULL) AS best_f1_class_1,
    if(classifies, metric['accuracy'], NULL) AS best_accuracy,
    if(classifies, metric['roc_auc'], NULL) AS best_roc_auc,
    if(classifies, NULL, metric['rmse']) AS best_rmse,
    if(classifies, NULL, metric['mae']) AS best_mae,
    if(classifies, NULL, metric['r2']) AS best_r2
FROM (SELECT *, experiment = 'classification_experiment' AS classifies FROM $finished_runs)
WHERE loss IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY job_id, experiment ORDER BY loss, started_at, run_id) = 1
