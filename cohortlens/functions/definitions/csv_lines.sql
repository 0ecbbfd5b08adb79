(
    -- Each line once, with its content and its unquoted fields; these are null if the quoting isn't sound.
    SELECT
        *,
        regexp_replace(if(line_no = 1, regexp_replace(line_text, '^\x{FEFF}', ''), line_text), '\r\z', '') AS content,
        if(
            regexp_full_match(content || ',', '(("([^"]|"")*"|[^",]*),)+'),
            list_transform(
                regexp_extract_all(content || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
                lambda field: if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
            ),
            NULL
        ) AS fields
    FROM (SELECT DISTINCT * FROM student_csv_lines)
)
