[
    'student_id', 'gender', 'ssc_percentage', 'hsc_percentage', 'degree_percentage', 'cgpa', 'entrance_exam_score',
    'technical_skill_score', 'soft_skill_score', 'internship_count', 'live_projects', 'work_experience_months',
    'certifications', 'attendance_percentage', 'backlogs', 'extracurricular_activities', 'placement_status',
    'salary_package_lpa'
]
