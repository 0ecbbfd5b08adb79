SELECT
    experiment,
    model_name,
    feature_set,
    tuning_method,
    run_id,
    model_path,
    lead(run_id) OVER newest_first AS previous_run_id,
    count(*) OVER same_key AS n_versions
FROM tracked_runs
WHERE run_status = 'FINISHED' AND (model_name || feature_set || tuning_method || model_path) IS NOT NULL
WINDOW
    same_key AS (PARTITION BY experiment, model_name, feature_set, tuning_method),
    newest_first AS (same_key ORDER BY ended_at DESC NULLS LAST, run_id DESC)
QUALIFY row_number() OVER newest_first = 1
