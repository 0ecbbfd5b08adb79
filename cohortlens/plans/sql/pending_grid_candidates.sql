WITH RECURSIVE
grids (experiment, model_name, axes) AS (
    VALUES
    ('classification_experiment', 'logistic_regression', [
        'C=0.001,0.01,0.1,1', 'class_weight=None,balanced', 'max_iter=1000,2000', 'penalty=l1,l2', 'tol=0.0001,0.001'
    ]),
    ('classification_experiment', 'random_forest', [
        'class_weight=None,balanced', 'max_depth=None,10', 'max_features=sqrt', 'min_samples_leaf=1,2',
        'min_samples_split=2,5', 'n_estimators=200,400'
    ]),
    ('classification_experiment', 'gbt_leaf', [
        'class_weight=None,balanced', 'learning_rate=0.05,0.1', 'max_depth=-1,8', 'min_child_samples=20,40',
        'n_estimators=100,200', 'num_leaves=31,63'
    ]),
    ('regression_experiment', 'random_forest', [
        'max_depth=None,10,20', 'min_samples_leaf=1,2', 'min_samples_split=2,5', 'n_estimators=100,200'
    ]),
    ('regression_experiment', 'gbt_level', [
        'colsample_bytree=0.8,1.0', 'learning_rate=0.03,0.05,0.1', 'max_depth=3,5,7', 'n_estimators=100,200',
        'subsample=0.8,1.0'
    ]),
    ('regression_experiment', 'gbt_leaf', [
        'learning_rate=0.03,0.05,0.1', 'max_depth=-1,5,10', 'n_estimators=100,200', 'num_leaves=15,31,63',
        'subsample=0.8,1.0'
    ])
),
positions AS (
    SELECT *, 0 AS candidate_no, []::VARCHAR[] AS settings FROM grids
    UNION ALL
    SELECT
        experiment,
        model_name,
        axes[2:],
        (candidate_no * len(options) + generate_subscripts(options, 1) - 1)::INT,
        list_append(settings, split_part(axes[1], '=', 1) || '=' || unnest(options))
    FROM (SELECT *, string_split(split_part(axes[1], '=', 2), ',') AS options FROM positions WHERE len(axes) > 0)
),
tried AS (SELECT * FROM $candidates WHERE search_stage = 'grid')
SELECT run_id, candidate_no, array_to_string(settings, ', ') AS params_text, complete IS NOT NULL AS was_tried
FROM tracked_runs
JOIN positions USING (experiment, model_name)
LEFT JOIN tried USING (run_id, candidate_no)
WHERE len(axes) = 0 AND run_id IN (SELECT run_id FROM tried) AND complete IS NOT TRUE
