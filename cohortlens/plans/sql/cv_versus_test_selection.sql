WITH scored AS (
    SELECT
        *,
        metric[if(experiment = 'classification_experiment', 'trial_best_f1', 'best_cv_score_neg_rmse')] AS cv_score
    FROM $finished_runs
)
SELECT
    job_id,
    experiment,
    count(*) AS n_runs,
    first(run_id ORDER BY loss, started_at, run_id) AS test_winner_id,
    first(run_id ORDER BY cv_score DESC, started_at, run_id) AS cv_winner_id,
    test_winner_id = cv_winner_id AS same_winner,
    first(loss ORDER BY cv_score DESC, started_at, run_id) - min(loss) AS test_score_gap
FROM scored
WHERE test_score IS NOT NULL AND cv_score IS NOT NULL
GROUP BY job_id, experiment
