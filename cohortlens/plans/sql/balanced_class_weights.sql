SELECT
    student_id,
    placement_status,
    count(*) OVER () / (count(DISTINCT placement_status) OVER () * count(*) OVER (PARTITION BY placement_status))
        AS class_weight
FROM $labelled_students
