SELECT if(placement_status = 1, 'Placed', 'Not Placed') AS placement_label, count(*) AS n_students
FROM students
WHERE placement_status IN (0, 1)
GROUP BY placement_status
