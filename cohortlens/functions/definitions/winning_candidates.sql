(
    SELECT * FROM $candidates WHERE complete
    QUALIFY row_number() OVER (PARTITION BY run_id, search_stage ORDER BY score DESC, candidate_no) = 1
)
