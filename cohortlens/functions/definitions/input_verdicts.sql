(
    -- For each row of the caller's "subjects", which have an id, the names of its missing and disallowed inputs.
    WITH
    texts AS (
        SELECT id, COLUMNS(* EXCLUDE (id))::VARCHAR
        FROM (SELECT DISTINCT id, gender, $numeric_inputs, extracurricular_activities FROM subjects)
    ),
    checked AS (
        SELECT
            *,
            text IS NULL OR (choices IS NULL AND NOT isfinite(try_cast(text AS DOUBLE))) AS is_missing,
            coalesce(list_contains(choices, text), try_cast(text AS DOUBLE) BETWEEN low AND high, false) AS is_allowed
        FROM texts UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (id))))
        JOIN $form_fields USING (column_name)
    )
    SELECT
        id,
        bool_and(is_allowed) AS is_valid,
        coalesce(string_agg(column_name, ',' ORDER BY field_no) FILTER (is_missing), '') AS missing_inputs,
        coalesce(string_agg(column_name, ',' ORDER BY field_no) FILTER (NOT is_missing AND NOT is_allowed), '')
            AS rejected_inputs
    FROM checked
    GROUP BY id
)
