count(*) FILTER (y_true = 1 AND y_pred = 1) AS tp,
count(*) FILTER (y_true = 0 AND y_pred = 1) AS fp,
count(*) FILTER (y_true = 0 AND y_pred = 0) AS tn,
count(*) FILTER (y_true = 1 AND y_pred = 0) AS fn,
(tp + tn) / count(*) AS accuracy,
list_avg([tp / nullif(tp + fn, 0), tn / nullif(tn + fp, 0)]) AS balanced_accuracy,
coalesce(tp / nullif(tp + fp, 0), 0) AS precision_class_1,
coalesce(tp / nullif(tp + fn, 0), 0) AS recall_class_1,
coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1_class_1
