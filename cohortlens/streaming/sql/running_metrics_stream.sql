SELECT run_id, $confusion_metrics FROM $predicted_classes GROUP BY run_id
