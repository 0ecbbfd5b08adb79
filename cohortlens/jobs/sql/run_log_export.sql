WITH
runs AS (
    SELECT
        run_id,
        experiment,
        model_name,
        feature_set,
        tuning_method,
        n_trials::VARCHAR AS n_trials,
        replace(experiment, '_experiment', '') AS task,
        if(task = 'classification', 'placement_status', 'salary_package_lpa') AS target,
        '0.2' AS test_size,
        '42' AS random_state,
        model_path AS model
    FROM $finished_runs
),
texts AS (UNPIVOT runs ON COLUMNS(* EXCLUDE (run_id, experiment)) INTO NAME entry_name VALUE text_value)
SELECT
    run_id, if(entry_name = 'model', 'artifact', 'param') AS entry_kind, entry_name, experiment, text_value,
    NULL::DOUBLE AS number_value
FROM texts
UNION ALL
SELECT run_id, 'metric', metric_name, experiment, NULL, metric_value FROM runs JOIN $current_metrics USING (run_id)
