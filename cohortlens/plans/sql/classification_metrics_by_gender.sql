WITH grouped AS (
    SELECT
        run_id,
        if(gender IN ('Female', 'Male'), gender, 'Unknown') AS gender_group,
        avg(y_pred) AS predicted_rate,
        $confusion_metrics
    FROM $predicted_classes LEFT JOIN students USING (student_id)
    GROUP BY run_id, gender_group
)
SELECT run_id, gender_group, tp, fp, tn, fn, predicted_rate, accuracy, precision_class_1, recall_class_1, f1_class_1
FROM grouped
