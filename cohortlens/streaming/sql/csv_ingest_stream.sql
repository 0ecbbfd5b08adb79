SELECT
    student_id,
    file_id,
    line_no,
    count(*) OVER (PARTITION BY student_id) AS n_lines,
    * EXCLUDE (student_id, file_id, line_no, delivered_at)
FROM $csv_records
QUALIFY row_number() OVER (PARTITION BY student_id ORDER BY delivered_at DESC, file_id DESC, line_no DESC) = 1
