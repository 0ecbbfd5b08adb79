(
    SELECT run_id, metric_name, metric_value FROM run_metrics
    WHERE isfinite(metric_value)
    QUALIFY row_number() OVER (PARTITION BY run_id, metric_name ORDER BY logged_at DESC, entry_id DESC) = 1
)
