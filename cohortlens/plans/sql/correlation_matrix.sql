WITH
numbers AS (
    SELECT student_id, name, x
    FROM (UNPIVOT students ON $numeric_inputs, placement_status, salary_package_lpa INTO NAME name VALUE x)
    WHERE isfinite(x)
),
measured AS (
    SELECT
        a.name AS column_a,
        b.name AS column_b,
        count(*) AS n,
        if(min(a.x) < max(a.x) AND min(b.x) < max(b.x), corr(a.x, b.x), NULL) AS correlation
    FROM numbers AS a JOIN numbers AS b USING (student_id)
    GROUP BY ALL
),
names AS (SELECT column_name FROM $form_fields WHERE choices IS NULL),
cells AS (SELECT column_name AS column_a, unnest((SELECT list(column_name) FROM names)) AS column_b FROM names)
SELECT column_a, column_b, coalesce(n, 0) AS n_pairs, correlation
FROM cells LEFT JOIN measured USING (column_a, column_b)
