SELECT request_id, p_placed, placement_label, salary_lpa, $dataset_band AS salary_band FROM $scored_requests
