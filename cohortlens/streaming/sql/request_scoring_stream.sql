SELECT
    request_id,
    if(p_placed IS NULL, 'rejected', 'scored') AS outcome,
    p_placed,
    placement_label,
    salary_lpa,
    $fixed_band AS salary_band
FROM (SELECT DISTINCT request_id FROM prediction_requests) LEFT JOIN $scored_requests USING (request_id)
