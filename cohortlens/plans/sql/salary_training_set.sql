WITH salaried AS (
    SELECT
        *,
        list_sort(list(DISTINCT gender) OVER ()) AS genders,
        list_sort(list(DISTINCT extracurricular_activities) OVER ()) AS activities
    FROM $valid_students
    WHERE isfinite(salary_package_lpa) AND salary_package_lpa > 0
)
SELECT
    student_id,
    [$numeric_inputs, improvement_degree, improvement_cgpa, avg_skill, academic_skill, skill_experience]
    || list_transform(genders, lambda text: (gender = text)::DOUBLE)
    || list_transform(activities, lambda text: (extracurricular_activities = text)::DOUBLE) AS features,
    ln(1 + salary_package_lpa) AS log_salary
FROM salaried
