SELECT
    run_id,
    job_id,
    model_name || '_' || feature_set AS run_name,
    metric['accuracy'] AS accuracy,
    metric['balanced_accuracy'] AS balanced_accuracy,
    metric['precision_class_1'] AS precision_class_1,
    metric['recall_class_1'] AS recall_class_1,
    metric['f1_class_1'] AS f1_class_1,
    metric['roc_auc'] AS roc_auc,
    metric['pr_auc'] AS pr_auc,
    metric['grid_best_f1'] AS grid_best_f1,
    metric['trial_best_f1'] AS trial_best_f1,
    row_number() OVER (PARTITION BY job_id ORDER BY loss NULLS LAST, started_at, run_id)::INT AS run_rank
FROM $finished_runs
WHERE experiment = 'classification_experiment'
