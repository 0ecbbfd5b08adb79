SELECT
    run_id,
    threshold,
    tp,
    fp,
    tp / nullif(positives, 0) AS recall_class_1,
    fp / nullif(negatives, 0) AS false_positive_rate,
    tp / (tp + fp) AS precision_class_1
FROM $probability_cuts
