WITH gaps AS (
    SELECT experiment, model_name, params, max(score) OVER (PARTITION BY run_id) - score AS gap
    FROM $candidates JOIN tracked_runs USING (run_id)
    WHERE search_stage = 'grid' AND complete AND model_name IS NOT NULL
)
SELECT
    experiment,
    model_name,
    param_name,
    param_value,
    count(*) AS n_candidates,
    count(*) FILTER (gap = 0) AS n_best,
    avg(gap) AS mean_gap,
    max(gap) AS max_gap
FROM (SELECT *, unnest(params, recursive := true) FROM gaps)
GROUP BY ALL
