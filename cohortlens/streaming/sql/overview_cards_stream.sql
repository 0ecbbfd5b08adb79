SELECT * EXCLUDE (n_not_placed) FROM (SELECT campus_id, $card_figures FROM $current_students GROUP BY campus_id)
