(SELECT DISTINCT *, $derived_features FROM prediction_requests WHERE $is_valid)
