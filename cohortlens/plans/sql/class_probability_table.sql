SELECT request_id, class_label, probability, class_label = placement_label AS is_predicted
FROM (
    SELECT
        request_id,
        unnest(['Not Placed', 'Placed']) AS class_label,
        unnest([1 - p_placed, p_placed]) AS probability,
        placement_label
    FROM $scored_requests
)
