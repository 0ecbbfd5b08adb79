(
    SELECT unnest(names) AS feature, generate_subscripts(names, 1) AS slot
    FROM (
        SELECT list(column_name ORDER BY field_no) || [
            'avg_academic', 'weighted_score', 'improvement_degree', 'improvement_cgpa', 'total_experience',
            'avg_skill', 'academic_skill', 'skill_experience', 'employability_score'
        ] AS names
        FROM $form_fields WHERE field_no BETWEEN 2 AND 14
    )
)
