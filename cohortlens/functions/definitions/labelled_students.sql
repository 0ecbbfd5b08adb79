(SELECT * FROM $valid_students WHERE placement_status IN (0, 1))
