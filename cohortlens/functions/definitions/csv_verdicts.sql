(
    -- Each data line with its first fault, if any, and a map from expected column names to their texts.
    WITH
    lines AS $csv_lines,
    cells AS (
        SELECT
            line.* EXCLUDE (line_text, content),
            header.fields AS names,
            unnest($csv_columns) AS name
        FROM lines AS line
        LEFT JOIN lines AS header ON header.file_id = line.file_id AND header.line_no = 1
        WHERE line.line_no > 1 AND line.content <> ''
    ),
    checked AS (
        SELECT
            *,
            fields[list_position(names, name)] AS raw,
            if(raw IN ('', 'NA', 'N/A', 'NaN', 'null'), NULL, raw) AS text,
            if(regexp_full_match(text, '-?[0-9]+(\.0+)?'), split_part(text, '.', 1), NULL) AS whole,
            CASE
                WHEN name = 'student_id' THEN try_cast(whole AS BIGINT) IS NOT NULL
                WHEN text IS NULL OR name IN ('gender', 'extracurricular_activities') THEN true
                WHEN regexp_matches(name, 'percentage|cgpa|score|salary')
                    THEN regexp_full_match(text, '-?[0-9]+(\.[0-9]+)?')
                ELSE try_cast(whole AS INT) IS NOT NULL
            END AS readable
        FROM cells
    )
    SELECT
        file_id,
        line_no,
        delivered_at,
        map_from_entries(list((name, text))) AS cell,
        CASE
            WHEN NOT coalesce(list_contains(names, 'student_id'), false) THEN 'no_header'
            WHEN len(fields) IS DISTINCT FROM len(names) THEN 'bad_shape'
            WHEN NOT bool_and(readable) THEN 'bad_value'
        END AS fault
    FROM checked
    GROUP BY file_id, line_no, delivered_at, names, fields
)
