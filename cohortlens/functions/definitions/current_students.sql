(
    SELECT * FROM $winning_updates
    UNION ALL BY NAME
    SELECT * FROM students ANTI JOIN student_updates USING (student_id)
)
