SELECT
    request_id,
    update_id,
    (p_placed > 0.5)::INT AS predicted_status,
    placement_status AS actual_status,
    predicted_status = actual_status AS is_right
FROM $scored_requests JOIN student_updates USING (student_id)
WHERE placement_status IN (0, 1) AND epoch_us(changed_at) - epoch_us(submitted_at) BETWEEN 1 AND 720 * 3600000000
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY changed_at, update_id) = 1
