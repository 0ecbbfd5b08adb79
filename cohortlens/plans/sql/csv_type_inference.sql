WITH
lines AS $csv_lines,
header_fields AS (
    SELECT *, generate_subscripts(fields, 1)::INT AS column_no, unnest(fields) AS column_name
    FROM lines WHERE line_no = 1
),
cells AS (
    SELECT header.file_id, column_no, column_name, line.fields[column_no] AS text
    FROM header_fields AS header
    LEFT JOIN lines AS line
        ON line.file_id = header.file_id AND line.line_no > 1 AND line.content NOT IN ('', header.content)
        AND len(line.fields) = len(header.fields)
)
SELECT
    file_id,
    column_no,
    column_name,
    count(*) FILTER (text IN ('', 'NA', 'N/A', 'NaN', 'null')) AS n_null,
    count(*) FILTER (regexp_full_match(text, '-?[0-9]+')) AS n_integer,
    count(*) FILTER (regexp_full_match(text, '-?[0-9]+\.[0-9]+')) AS n_fraction,
    count(text) - n_null - n_integer - n_fraction AS n_text,
    CASE WHEN n_text > 0 THEN 'string' WHEN n_integer > 0 AND n_fraction = 0 THEN 'integer' ELSE 'double' END
        AS inferred_type,
    if(n_text > 0, 'categorical', 'numeric') AS feature_kind
FROM cells
GROUP BY file_id, column_no, column_name
