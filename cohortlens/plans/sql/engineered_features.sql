SELECT student_id, $derived_features FROM (SELECT * REPLACE ($finite_inputs) FROM students)
