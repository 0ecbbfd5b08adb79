degree_percentage - hsc_percentage AS improvement_degree,
cgpa * 10 - degree_percentage AS improvement_cgpa,
(technical_skill_score + soft_skill_score) / 2 AS avg_skill,
technical_skill_score + soft_skill_score AS skill_score_total,
(ssc_percentage + hsc_percentage + degree_percentage + cgpa * 10) / 4 AS avg_academic,
0.2e0 * ssc_percentage + 0.2e0 * hsc_percentage + 0.3e0 * degree_percentage + 0.3e0 * (cgpa * 10) AS weighted_score,
internship_count::BIGINT + live_projects + certifications + work_experience_months AS total_experience,
avg_academic * avg_skill / 100 AS academic_skill,
skill_score_total * (1 + internship_count::BIGINT + live_projects) AS skill_experience,
0.35e0 * technical_skill_score + 0.25e0 * soft_skill_score + 0.15e0 * internship_count
+ 0.15e0 * live_projects + 0.10e0 * certifications AS employability_score
