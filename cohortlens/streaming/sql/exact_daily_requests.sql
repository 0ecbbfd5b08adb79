-- What the request monitor keeps, with an exact count where it estimates the number of students.
SELECT
    make_timestamp(epoch_us(submitted_at))::DATE AS request_day,
    if(prediction_task IN ('Classification', 'Regression'), prediction_task, 'Other') AS task_group,
    count(*) AS n_requests,
    count(*) FILTER (NOT $is_valid) AS n_invalid,
    count(*) FILTER (epoch_us(received_at) - epoch_us(submitted_at) > 3600000000) AS n_late,
    count(DISTINCT student_id) AS n_students
FROM (SELECT DISTINCT * FROM prediction_requests WHERE submitted_at IS NOT NULL)
GROUP BY request_day, task_group
