(SELECT DISTINCT * FROM class_predictions WHERE y_true IN (0, 1) AND y_pred IN (0, 1))
