WITH
subjects AS (SELECT student_id AS id, * FROM students),
per_task AS (SELECT *, unnest(['classification', 'regression']) AS task FROM subjects JOIN $input_verdicts USING (id))
SELECT
    task,
    CASE
        WHEN missing_inputs <> '' THEN 'missing: ' || missing_inputs
        WHEN rejected_inputs <> '' THEN 'not allowed: ' || rejected_inputs
        WHEN task = 'classification' AND (placement_status IN (0, 1)) IS NOT TRUE THEN 'no usable placement_status'
        WHEN task = 'regression' AND (isfinite(salary_package_lpa) AND salary_package_lpa > 0) IS NOT TRUE
            THEN 'no usable salary_package_lpa'
    END AS reason,
    count(*) AS n_students
FROM per_task
GROUP BY task, reason
HAVING reason IS NOT NULL
