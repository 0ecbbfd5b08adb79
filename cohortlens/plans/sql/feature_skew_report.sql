WITH
as_trained AS $valid_requests,
as_served AS (SELECT * REPLACE ($form_features) FROM as_trained),
compared AS (
    SELECT feature, training, serving, abs(training - serving) AS difference
    FROM (UNPIVOT as_trained ON COLUMNS('skill|improvement') INTO NAME feature VALUE training)
    JOIN (UNPIVOT as_served ON COLUMNS('skill|improvement') INTO NAME feature VALUE serving) USING (request_id, feature)
)
SELECT
    feature,
    count(difference) AS n_requests,
    count(*) FILTER (difference > 1e-9) AS n_different,
    avg(training) AS mean_training,
    avg(serving) AS mean_serving,
    avg(difference) AS mean_abs_diff,
    max(difference) AS max_abs_diff
FROM unnest(['avg_skill', 'academic_skill', 'improvement_cgpa', 'improvement_degree', 'skill_experience'])
    AS names (feature)
LEFT JOIN compared USING (feature)
GROUP BY feature
