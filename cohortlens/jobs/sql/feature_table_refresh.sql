WITH
winners AS (
    SELECT *, $is_valid AS is_valid, student_id IN (SELECT student_id FROM $valid_students) AS was_stored
    FROM $winning_updates
),
fresh AS (SELECT student_id, $derived_features FROM winners WHERE is_valid)
SELECT
    student_id,
    update_id,
    CASE
        WHEN is_valid AND was_stored THEN 'update'
        WHEN is_valid THEN 'insert'
        WHEN was_stored THEN 'delete'
        ELSE 'none'
    END AS refresh_action,
    fresh.* EXCLUDE (student_id)
FROM winners LEFT JOIN fresh USING (student_id)
