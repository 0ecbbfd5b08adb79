WITH
jobs AS (
    SELECT DISTINCT job_id, experiment, experiment = 'classification_experiment' AS classifies
    FROM tracked_runs WHERE experiment IN ('classification_experiment', 'regression_experiment')
),
models AS (
    SELECT *, unnest([if(classifies, 'logistic_regression', 'gbt_level'), 'random_forest', 'gbt_leaf']) AS model_name
    FROM jobs
),
feature_sets AS (
    SELECT
        *,
        unnest(['original_features', if(classifies, 'with_feature_engineering', 'selected_fe_features')]) AS feature_set
    FROM models
),
planned AS (
    SELECT *, unnest(if(classifies, ['GridSearch+Trials'], ['Baseline', 'GridSearch', 'Trials'])) AS tuning_method
    FROM feature_sets
)
SELECT
    job_id,
    experiment,
    model_name,
    feature_set,
    tuning_method,
    count(run_id) AS n_attempts,
    first(run_status ORDER BY started_at DESC, run_id DESC) AS last_status
FROM planned LEFT JOIN tracked_runs USING (job_id, experiment, model_name, feature_set, tuning_method)
GROUP BY ALL
HAVING count(model_path) FILTER (run_status = 'FINISHED') = 0
