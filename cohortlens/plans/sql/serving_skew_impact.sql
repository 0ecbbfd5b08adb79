WITH
as_trained AS (SELECT id, salary_lpa, $fixed_band AS band FROM $scored_requests),
subjects AS (SELECT request_id AS id, * REPLACE ($form_features) FROM $valid_requests),
as_served AS (SELECT *, $fixed_band AS band FROM $served_outputs)
SELECT
    id AS request_id,
    as_trained.salary_lpa AS salary_training,
    as_served.salary_lpa AS salary_serving,
    greatest(pred_log, 0) AS salary_unconverted,
    as_trained.band <> as_served.band AS band_changed
FROM as_trained JOIN as_served USING (id)
