SELECT
    student_id,
    CASE
        WHEN update_id IS NULL THEN 'kept'
        WHEN student_id IN (SELECT student_id FROM students) THEN 'updated'
        ELSE 'inserted'
    END AS change_kind,
    update_id,
    campus_id,
    gender,
    $numeric_inputs,
    extracurricular_activities,
    placement_status,
    if(isfinite(salary_package_lpa), salary_package_lpa, NULL) AS salary_package_lpa
FROM (SELECT * REPLACE ($finite_inputs) FROM $current_students)
