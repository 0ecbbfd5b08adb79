(
    WITH subjects AS (SELECT request_id AS id, * FROM $valid_requests)
    SELECT * FROM subjects JOIN $served_outputs USING (id)
)
