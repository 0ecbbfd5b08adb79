(
    SELECT DISTINCT
        run_id,
        y_proba AS threshold,
        (sum(y_true) OVER from_top)::BIGINT AS tp,
        (sum(1 - y_true) OVER from_top)::BIGINT AS fp,
        (sum(y_true) OVER (PARTITION BY run_id))::BIGINT AS positives,
        (sum(1 - y_true) OVER (PARTITION BY run_id))::BIGINT AS negatives
    FROM (SELECT DISTINCT * FROM class_predictions)
    WHERE y_true IN (0, 1) AND y_proba BETWEEN 0 AND 1 AND isfinite(y_proba)
    WINDOW from_top AS (PARTITION BY run_id ORDER BY y_proba DESC)
)
