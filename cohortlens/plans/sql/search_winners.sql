WITH
counts AS (
    SELECT run_id, search_stage, count(*) AS n_candidates, count(*) FILTER (complete) AS n_complete
    FROM $candidates GROUP BY ALL
),
best AS (
    SELECT
        run_id,
        search_stage,
        candidate_no AS best_candidate_no,
        mean_score AS best_score,
        coalesce(
            array_to_string(list_transform(list_sort(params), lambda p: p.param_name || '=' || p.param_value), ', '), ''
        ) AS best_params
    FROM $winning_candidates
)
SELECT * FROM counts LEFT JOIN best USING (run_id, search_stage)
