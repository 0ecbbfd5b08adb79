WITH
labelled AS $labelled_students,
requests AS (
    SELECT DISTINCT
        request_id,
        gender,
        extracurricular_activities AS activity,
        (SELECT list_sort(list(DISTINCT s.gender)) FROM labelled AS s) AS genders,
        (SELECT list_sort(list(DISTINCT s.extracurricular_activities)) FROM labelled AS s) AS activities,
        $numeric_inputs,
        $derived_features
    FROM prediction_requests
    WHERE len(list_filter([$numeric_inputs], lambda x: isfinite(x))) = 13
),
numbers AS (
    UNPIVOT requests ON COLUMNS(* EXCLUDE (request_id, gender, activity, genders, activities)) INTO NAME feature VALUE x
)
SELECT
    request_id,
    list((x - centre) / spread ORDER BY slot)
    || list_transform(genders, lambda text: if(gender = text, 1e0, 0e0))
    || list_transform(activities, lambda text: if(activity = text, 1e0, 0e0)) AS features
FROM numbers JOIN $scaling USING (feature)
WHERE n_students > 0
GROUP BY request_id, gender, activity, genders, activities
