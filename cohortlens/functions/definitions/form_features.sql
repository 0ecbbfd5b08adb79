(ssc_percentage + hsc_percentage + degree_percentage) / 3 AS academic_skill,
cgpa - degree_percentage / 10 AS improvement_cgpa,
internship_count::BIGINT + live_projects + certifications AS skill_experience
