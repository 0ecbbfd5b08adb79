WITH cells AS (
    UNPIVOT (SELECT COLUMNS(* EXCLUDE (student_id, campus_id))::VARCHAR FROM students)
    ON COLUMNS(*) INTO NAME column_name VALUE text
)
SELECT
    column_name,
    (SELECT count(*) FROM students) - count(text) FILTER (choices IS NOT NULL OR isfinite(x)) AS n_missing,
    count(*) FILTER (isfinite(x) AND x < low) AS n_below,
    count(*) FILTER (isfinite(x) AND x > high) AS n_above,
    count(*) FILTER (NOT list_contains(choices, text)) AS n_unknown,
    count(*) FILTER (list_contains(choices, text) OR isfinite(x) AND x BETWEEN low AND coalesce(high, x)) AS n_ok
FROM $form_fields
LEFT JOIN (SELECT *, try_cast(text AS DOUBLE) AS x FROM cells) USING (column_name)
GROUP BY column_name
