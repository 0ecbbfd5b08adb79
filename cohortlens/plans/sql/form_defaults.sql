SELECT * FROM $typical_student
