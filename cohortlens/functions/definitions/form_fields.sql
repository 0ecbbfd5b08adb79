(
    VALUES
    (1, 'gender', NULL, NULL, ['Male', 'Female']),
    (2, 'ssc_percentage', 0, 100, NULL),
    (3, 'hsc_percentage', 0, 100, NULL),
    (4, 'degree_percentage', 0, 100, NULL),
    (5, 'cgpa', 0, 10, NULL),
    (6, 'entrance_exam_score', 0, 100, NULL),
    (7, 'technical_skill_score', 0, 100, NULL),
    (8, 'soft_skill_score', 0, 100, NULL),
    (9, 'internship_count', 0, 50, NULL),
    (10, 'live_projects', 0, 50, NULL),
    (11, 'work_experience_months', 0, 240, NULL),
    (12, 'certifications', 0, 50, NULL),
    (13, 'attendance_percentage', 0, 100, NULL),
    (14, 'backlogs', 0, 50, NULL),
    (15, 'extracurricular_activities', NULL, NULL, ['Yes', 'No']),
    (16, 'placement_status', 0, 1, NULL),
    (17, 'salary_package_lpa', 0, NULL, NULL)
) AS form_fields (field_no, column_name, low, high, choices)
