WITH subjects AS (SELECT student_id AS id, * FROM $valid_students WHERE placement_status IS NULL)
SELECT
    campus_id,
    count(*) AS n_pending,
    count(*) FILTER (p_placed > 0.5) AS n_predicted_placed,
    sum(p_placed) AS expected_placed,
    sum(p_placed * salary_lpa) / nullif(expected_placed, 0) AS expected_salary_lpa
FROM subjects JOIN $served_outputs USING (id)
GROUP BY campus_id
