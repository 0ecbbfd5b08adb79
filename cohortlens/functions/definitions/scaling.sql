(
    SELECT feature, slot, count(x) AS n_students, avg(x) AS centre, if(min(x) = max(x), 1, stddev_pop(x)) AS spread
    FROM $scaled_features
    LEFT JOIN (
        UNPIVOT $labelled_students ON COLUMNS(* EXCLUDE (gender, extracurricular_activities)) INTO NAME feature VALUE x
    ) USING (feature)
    GROUP BY feature, slot
)
