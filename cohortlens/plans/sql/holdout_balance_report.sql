WITH
labelled AS $labelled_students,
holdouts AS (
    SELECT
        run_id, count(*) AS n_ids, count(placement_status) AS n_test, count(*) FILTER (placement_status = 1) AS placed
    FROM (SELECT DISTINCT run_id, student_id FROM class_predictions) LEFT JOIN labelled USING (student_id)
    GROUP BY run_id
),
sides AS (SELECT *, (SELECT count(*) FROM labelled) - n_test AS n_train FROM holdouts)
SELECT
    run_id,
    n_test,
    n_train,
    n_ids - n_test AS n_unmatched,
    placed / nullif(n_test, 0) AS test_rate,
    ((SELECT sum(placement_status) FROM labelled) - placed) / nullif(n_train, 0) AS train_rate
FROM sides
