SELECT
    run_id,
    job_id,
    model_name || ' | ' || feature_set || ' | ' || tuning_method AS experiment_name,
    metric['mae'] AS mae,
    metric['mse'] AS mse,
    metric['rmse'] AS rmse,
    metric['r2'] AS r2,
    metric['best_cv_score_neg_rmse'] AS best_cv_score_neg_rmse,
    row_number() OVER (PARTITION BY job_id ORDER BY loss NULLS LAST, started_at, run_id)::INT AS run_rank
FROM $finished_runs
WHERE experiment = 'regression_experiment'
