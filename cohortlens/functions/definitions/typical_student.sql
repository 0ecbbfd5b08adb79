(
    WITH present AS (SELECT * REPLACE ($finite_inputs) FROM students)
    SELECT
        coalesce(
            (SELECT gender FROM students WHERE gender IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1), 'Male'
        ) AS gender,
        coalesce(median(ssc_percentage), 70) AS ssc_percentage,
        coalesce(median(hsc_percentage), 72) AS hsc_percentage,
        coalesce(median(degree_percentage), 75) AS degree_percentage,
        coalesce(median(cgpa), 7.5) AS cgpa,
        coalesce(median(entrance_exam_score), 68) AS entrance_exam_score,
        coalesce(median(technical_skill_score), 72) AS technical_skill_score,
        coalesce(median(soft_skill_score), 70) AS soft_skill_score,
        coalesce(trunc(median(internship_count)), 1)::INT AS internship_count,
        coalesce(trunc(median(live_projects)), 1)::INT AS live_projects,
        coalesce(trunc(median(work_experience_months)), 6)::INT AS work_experience_months,
        coalesce(trunc(median(certifications)), 1)::INT AS certifications,
        coalesce(median(attendance_percentage), 85) AS attendance_percentage,
        coalesce(trunc(median(backlogs)), 0)::INT AS backlogs,
        coalesce(
            (
                SELECT extracurricular_activities FROM students WHERE extracurricular_activities IS NOT NULL
                GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1
            ),
            'Yes'
        ) AS extracurricular_activities
    FROM present
)
