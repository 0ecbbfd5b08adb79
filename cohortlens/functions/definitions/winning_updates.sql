(
    SELECT * FROM student_updates
    QUALIFY row_number() OVER (PARTITION BY student_id ORDER BY changed_at DESC NULLS LAST, update_id DESC) = 1
)
