WITH counts AS (
    SELECT
        run_id,
        CASE y_pred WHEN 0 THEN 'Not Placed' WHEN 1 THEN 'Placed' ELSE y_pred::VARCHAR END AS placement_label,
        count(DISTINCT student_id) AS n_students
    FROM class_predictions
    WHERE y_pred IS NOT NULL
    GROUP BY ALL
)
SELECT
    *,
    100 * n_students / sum(n_students) OVER (PARTITION BY run_id) AS share_pct,
    row_number() OVER (PARTITION BY run_id ORDER BY n_students DESC, placement_label)::INT AS label_rank
FROM counts
