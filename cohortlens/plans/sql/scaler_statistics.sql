SELECT feature, n_students, centre, spread FROM $scaling
