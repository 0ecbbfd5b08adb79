WITH
kept AS (
    SELECT * FROM $finished_runs
    WHERE experiment = 'regression_experiment' AND test_score IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY job_id, model_name, feature_set, tuning_method ORDER BY started_at DESC, run_id DESC
    ) = 1
),
gains AS (
    SELECT model_name, feature_set, tuned.tuning_method, untuned.test_score - tuned.test_score AS gain
    FROM kept AS tuned JOIN kept AS untuned USING (job_id, model_name, feature_set)
    WHERE untuned.tuning_method = 'Baseline' AND tuned.tuning_method IN ('GridSearch', 'Trials')
)
SELECT
    model_name,
    feature_set,
    tuning_method,
    count(*) AS n_jobs,
    count(*) FILTER (gain > 0) AS n_better,
    avg(gain) AS mean_gain,
    median(gain) AS median_gain
FROM gains
GROUP BY ALL
