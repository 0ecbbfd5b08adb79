coalesce(
    gender IN ('Male', 'Female')
    AND ssc_percentage BETWEEN 0 AND 100
    AND hsc_percentage BETWEEN 0 AND 100
    AND degree_percentage BETWEEN 0 AND 100
    AND cgpa BETWEEN 0 AND 10
    AND entrance_exam_score BETWEEN 0 AND 100
    AND technical_skill_score BETWEEN 0 AND 100
    AND soft_skill_score BETWEEN 0 AND 100
    AND internship_count BETWEEN 0 AND 50
    AND live_projects BETWEEN 0 AND 50
    AND work_experience_months BETWEEN 0 AND 240
    AND certifications BETWEEN 0 AND 50
    AND attendance_percentage BETWEEN 0 AND 100
    AND backlogs BETWEEN 0 AND 50
    AND extracurricular_activities IN ('Yes', 'No'),
    false
)
