WITH
training AS (
    SELECT column_name, avg(x) AS training_mean, stddev_pop(x) AS training_std, min(x) = max(x) AS is_constant
    FROM (UNPIVOT $labelled_students ON $numeric_inputs INTO NAME column_name VALUE x)
    GROUP BY ALL
),
monthly AS (
    SELECT
        date_trunc('month', make_timestamp(epoch_us(submitted_at)))::DATE AS request_month,
        column_name,
        count(*) AS n_requests,
        avg(x) AS request_mean
    FROM (UNPIVOT $valid_requests ON $numeric_inputs INTO NAME column_name VALUE x)
    WHERE submitted_at IS NOT NULL
    GROUP BY ALL
)
SELECT * EXCLUDE (is_constant), (request_mean - training_mean) / if(is_constant, 1, training_std) AS mean_shift
FROM monthly LEFT JOIN training USING (column_name)
