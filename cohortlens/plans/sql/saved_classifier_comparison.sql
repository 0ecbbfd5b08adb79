WITH
subjects AS (SELECT student_id AS id, * FROM $labelled_students),
predictions AS (
    SELECT
        model_key,
        placement_status AS y_true,
        (model_output > 0.5)::INT AS y_pred,
        max(y_pred) FILTER (model_key = 'best_classification') OVER (PARTITION BY id) AS served_pred
    FROM subjects JOIN $model_outputs USING (id)
    WHERE model_task = 'classification'
),
rated AS (
    SELECT model_key, count(*) FILTER (y_pred <> served_pred) AS n_disagree, $confusion_metrics
    FROM predictions GROUP BY model_key
)
SELECT
    model_key, tp, fp, tn, fn, accuracy, f1_class_1, n_disagree,
    row_number() OVER (ORDER BY f1_class_1 DESC, model_key)::INT AS model_rank
FROM rated
