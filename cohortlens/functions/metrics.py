"""Confusion matrix counts and derived classification metrics. Class 1 is the positive class."""

from __future__ import annotations

HAS_BINARY_LABELS = "y_true IN (0, 1) AND y_pred IN (0, 1)"
IS_VALID_PROBABILITY = "y_proba >= 0 AND y_proba <= 1"
IS_VALID_LOG_PREDICTION = "pred_log >= -20 AND pred_log <= 20"
IS_VALID_SALARY_PAIR = (
    f"actual_lpa > 0 AND actual_lpa < double('inf') AND {IS_VALID_LOG_PREDICTION}"
)

# The (actual, predicted) classes of each confusion matrix cell.
CONFUSION_CELLS = {"tp": (1, 1), "fp": (0, 1), "tn": (0, 0), "fn": (1, 0)}


def confusion_counts(
    actual: str = "y_true", predicted: str = "y_pred"
) -> dict[str, str]:
    """Build the aggregate expressions for tp, fp, tn and fn."""
    return {
        cell: f"count_if({actual} = {actual_class} AND {predicted} = {predicted_class})"
        for cell, (actual_class, predicted_class) in CONFUSION_CELLS.items()
    }


def safe_divide(numerator: str, denominator: str) -> str:
    """Return ``numerator / denominator``, or 0 if the denominator is zero or either operand is null."""
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


_RECALL_1 = "try_divide(tp, tp + fn)"
_RECALL_0 = "try_divide(tn, tn + fp)"

F1 = safe_divide("2 * tp", "2 * tp + fp + fn")
CONFUSION_METRICS = {
    "accuracy": safe_divide("tp + tn", "tp + fp + tn + fn"),
    "balanced_accuracy": f"coalesce(({_RECALL_1} + {_RECALL_0}) / 2, {_RECALL_1}, {_RECALL_0}, 0D)",
    "precision_class_1": safe_divide("tp", "tp + fp"),
    "recall_class_1": safe_divide("tp", "tp + fn"),
    "f1_class_1": F1,
}

# F1 to 24 decimal places, for sorting: with billions of rows, distinct fractions can round to the same double.
F1_AS_FRACTION = "coalesce(try_divide(CAST(2 * tp AS decimal(14, 0)), CAST(2 * tp + fp + fn AS decimal(23, 0))), 0)"
