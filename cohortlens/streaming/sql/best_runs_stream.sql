SELECT
    experiment,
    model_name,
    row_number() OVER (PARTITION BY experiment, model_name ORDER BY loss, started_at, run_id)::INT AS run_rank,
    run_id,
    test_score AS score
FROM $finished_runs
WHERE model_name IS NOT NULL AND test_score IS NOT NULL
QUALIFY run_rank <= 3
