(
    SELECT
        file_id,
        line_no,
        delivered_at,
        cell['student_id']::BIGINT AS student_id,
        cell['gender'] AS gender,
        cell['ssc_percentage']::DOUBLE AS ssc_percentage,
        cell['hsc_percentage']::DOUBLE AS hsc_percentage,
        cell['degree_percentage']::DOUBLE AS degree_percentage,
        cell['cgpa']::DOUBLE AS cgpa,
        cell['entrance_exam_score']::DOUBLE AS entrance_exam_score,
        cell['technical_skill_score']::DOUBLE AS technical_skill_score,
        cell['soft_skill_score']::DOUBLE AS soft_skill_score,
        cell['internship_count']::INT AS internship_count,
        cell['live_projects']::INT AS live_projects,
        cell['work_experience_months']::INT AS work_experience_months,
        cell['certifications']::INT AS certifications,
        cell['attendance_percentage']::DOUBLE AS attendance_percentage,
        cell['backlogs']::INT AS backlogs,
        cell['extracurricular_activities'] AS extracurricular_activities,
        cell['placement_status']::INT AS placement_status,
        cell['salary_package_lpa']::DOUBLE AS salary_package_lpa
    FROM $csv_verdicts
    WHERE fault IS NULL
)
