WITH subjects AS (SELECT student_id AS id, * FROM $valid_students)
SELECT
    model_key,
    id AS student_id,
    model_output,
    if(model_task = 'classification', (model_output > 0.5)::INT, NULL) AS predicted_status,
    if(model_task = 'regression', greatest(exp(model_output) - 1, 0), NULL) AS predicted_lpa
FROM $model_outputs
