WITH
won AS (SELECT run_id, unnest(params, recursive := true) FROM $winning_candidates WHERE search_stage = 'grid'),
numbers AS (
    SELECT DISTINCT
        run_id,
        param_name,
        concat(model_name, '.', param_name) AS setting,
        CASE
            WHEN setting = 'random_forest.max_depth' AND param_value IN ('None', '-1') THEN 10
            WHEN setting = 'gbt_leaf.max_depth' AND param_value IN ('None', '-1') THEN 8
            WHEN regexp_full_match(param_value, '-?[0-9]+(\.[0-9]+)?') THEN param_value::DOUBLE
        END AS v
    FROM won JOIN tracked_runs USING (run_id)
    WHERE experiment = 'classification_experiment'
),
narrowed AS (
    SELECT
        *,
        CASE setting
            WHEN 'logistic_regression.C' THEN [greatest(v / 5, 0.0001), 5 * v, NULL]
            WHEN 'logistic_regression.tol' THEN [v / 10, 10 * v, NULL]
            WHEN 'random_forest.n_estimators' THEN [greatest(v - 100, 100), v + 100, 50]
            WHEN 'random_forest.min_samples_split' THEN [greatest(v - 1, 2), v + 3, 1]
            WHEN 'random_forest.min_samples_leaf' THEN [greatest(v - 1, 1), v + 2, 1]
            WHEN 'random_forest.max_depth' THEN [greatest(v - 2, 3), v + 2, 2]
            WHEN 'gbt_leaf.n_estimators' THEN [greatest(v - 50, 50), v + 100, 25]
            WHEN 'gbt_leaf.learning_rate' THEN [greatest(v / 2, 0.01), least(2 * v, 0.3), NULL]
            WHEN 'gbt_leaf.num_leaves' THEN [greatest(v - 16, 15), v + 32, 8]
            WHEN 'gbt_leaf.min_child_samples' THEN [greatest(v - 10, 5), v + 20, 5]
            WHEN 'gbt_leaf.max_depth' THEN [greatest(v - 2, 3), v + 2, 2]
        END AS bounds
    FROM numbers
    WHERE v IS NOT NULL
)
SELECT
    run_id,
    param_name,
    bounds[1] AS low_bound,
    bounds[2] AS high_bound,
    bounds[3]::INT AS step_size,
    param_name = 'max_depth' AS allows_unlimited
FROM narrowed
WHERE bounds IS NOT NULL
