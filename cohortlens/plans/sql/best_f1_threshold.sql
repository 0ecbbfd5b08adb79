WITH
cuts AS (
    SELECT *, positives - tp AS fn, 2 * tp / (tp + fp + positives) AS f1 FROM $probability_cuts WHERE positives > 0
),
default_cuts AS (SELECT run_id, arg_min(f1, threshold) AS f1_at_half FROM cuts WHERE threshold > 0.5 GROUP BY run_id)
SELECT run_id, threshold AS best_threshold, f1 AS best_f1, tp, fp, fn, coalesce(f1_at_half, 0) AS default_f1
FROM cuts LEFT JOIN default_cuts USING (run_id)
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY f1 DESC, threshold DESC) = 1
