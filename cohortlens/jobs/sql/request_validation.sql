WITH subjects AS (SELECT request_id AS id, * FROM prediction_requests)
SELECT id AS request_id, is_valid, missing_inputs, rejected_inputs FROM $input_verdicts
