SELECT
    request_id,
    (technical_skill_score + soft_skill_score) / 2 AS avg_skill,
    academic_skill,
    improvement_cgpa,
    degree_percentage - hsc_percentage AS improvement_degree,
    skill_experience
FROM (SELECT *, $form_features FROM (SELECT DISTINCT * REPLACE ($finite_inputs) FROM prediction_requests))
