WITH requests AS (
    SELECT DISTINCT
        *,
        (SELECT list_sort(list_distinct(coalesce(list(s.gender), []))) FROM students AS s) AS genders,
        (SELECT list_sort(list_distinct(coalesce(list(s.extracurricular_activities), []))) FROM students AS s)
            AS activities
    FROM prediction_requests
)
SELECT
    request_id,
    list_transform(genders, lambda text: if(gender = text, 1, 0)) AS gender_flags,
    list_transform(activities, lambda text: if(extracurricular_activities = text, 1, 0)) AS activity_flags
FROM requests
