WITH
spread AS (
    SELECT salary, min(salary) OVER () AS lo, (max(salary) OVER () - lo) / 30 AS width FROM $placed_salaries
),
bins AS (SELECT unnest(range(if(width = 0, 1, 30)))::INT AS bin_no, * FROM (SELECT DISTINCT lo, width FROM spread)),
binned AS (SELECT salary, if(width = 0, 0, least(floor((salary - lo) / width), 29)) AS bin_no FROM spread)
SELECT bin_no, lo + bin_no * width AS bin_low, lo + (bin_no + 1) * width AS bin_high, count(salary) AS n_students
FROM bins LEFT JOIN binned USING (bin_no)
GROUP BY ALL
