(SELECT *, $derived_features FROM students WHERE $is_valid)
