WITH requests AS (
    SELECT DISTINCT * REPLACE ($finite_inputs), (SELECT t FROM $typical_student AS t) AS typical
    FROM prediction_requests
)
SELECT
    request_id,
    coalesce(gender, typical.gender) AS gender,
    coalesce(ssc_percentage, typical.ssc_percentage) AS ssc_percentage,
    coalesce(hsc_percentage, typical.hsc_percentage) AS hsc_percentage,
    coalesce(degree_percentage, typical.degree_percentage) AS degree_percentage,
    coalesce(cgpa, typical.cgpa) AS cgpa,
    coalesce(entrance_exam_score, typical.entrance_exam_score) AS entrance_exam_score,
    coalesce(technical_skill_score, typical.technical_skill_score) AS technical_skill_score,
    coalesce(soft_skill_score, typical.soft_skill_score) AS soft_skill_score,
    coalesce(internship_count, typical.internship_count) AS internship_count,
    coalesce(live_projects, typical.live_projects) AS live_projects,
    coalesce(work_experience_months, typical.work_experience_months) AS work_experience_months,
    coalesce(certifications, typical.certifications) AS certifications,
    coalesce(attendance_percentage, typical.attendance_percentage) AS attendance_percentage,
    coalesce(backlogs, typical.backlogs) AS backlogs,
    coalesce(extracurricular_activities, typical.extracurricular_activities) AS extracurricular_activities,
    (15 - list_count([$numeric_inputs]) - list_count([gender, extracurricular_activities]))::INT AS n_filled
FROM requests
