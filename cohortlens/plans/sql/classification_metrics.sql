WITH
usable AS (SELECT * FROM $predicted_classes WHERE y_proba BETWEEN 0 AND 1 AND isfinite(y_proba)),
ranked AS (
    SELECT
        *,
        rank() OVER (PARTITION BY run_id ORDER BY y_proba)
        + (count(*) OVER (PARTITION BY run_id, y_proba) - 1) / 2 AS mid_rank,
        avg(y_true) OVER (PARTITION BY run_id ORDER BY y_proba DESC) AS precision_here
    FROM usable
)
SELECT
    run_id,
    $confusion_metrics,
    (avg(mid_rank) FILTER (y_true = 1) - (tp + fn + 1) / 2) / nullif(tn + fp, 0) AS roc_auc,
    coalesce(avg(precision_here) FILTER (y_true = 1), 0) AS pr_auc
FROM ranked
GROUP BY run_id
