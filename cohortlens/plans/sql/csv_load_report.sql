WITH files AS (SELECT file_id, any_value(fields) FILTER (line_no = 1) AS names FROM $csv_lines GROUP BY file_id)
SELECT
    file_id,
    count(line_no) AS n_data_lines,
    count(line_no) FILTER (fault IS NULL) AS n_accepted,
    count(*) FILTER (fault = 'no_header') AS n_no_header,
    count(*) FILTER (fault = 'bad_shape') AS n_bad_shape,
    count(*) FILTER (fault = 'bad_value') AS n_bad_value,
    (18 - coalesce(len(list_intersect(names, $csv_columns)), 0))::INT AS n_absent_columns
FROM files LEFT JOIN $csv_verdicts USING (file_id)
GROUP BY file_id, names
