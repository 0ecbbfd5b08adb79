"""SQL expressions that convert model outputs to classes, labels, salaries and salary bands."""

from __future__ import annotations

from collections.abc import Sequence

from cohortlens.functions.sql import case, literal, is_in

PLACEMENT_LABELS = {0: "Not Placed", 1: "Placed"}
DECISION_THRESHOLD = 0.5
# Thresholds for the fixed salary bands, in lakh per annum (LPA).
MEDIUM_SALARY_THRESHOLD = 5
HIGH_SALARY_THRESHOLD = 9


def predicted_status(probability: str) -> str:
    """Return 1 if the placement probability exceeds the decision threshold, else 0."""
    return f"int({probability} > {literal(DECISION_THRESHOLD)})"


def placement_label(status: str) -> str:
    """Map status 0 or 1 to its label, and any other code to null."""
    return case(
        status, {code: literal(label) for code, label in PLACEMENT_LABELS.items()}
    )


def predicted_label(probability: str) -> str:
    """Map a placement probability to the predicted class label."""
    return placement_label(predicted_status(probability))


def label_or_code(prediction: str) -> str:
    """Map a predicted class of any type to its label, falling back to the raw value as a string."""
    return f"coalesce({placement_label(f'try_cast({prediction} AS int)')}, string({prediction}))"


def choice_or_default(text: str, choices: Sequence[str], default: str) -> str:
    """Return ``text`` if it exactly matches one of ``choices``, else the literal ``default``."""
    return f"IF({is_in(text, choices)}, {text}, {literal(default)})"


def salary_from_log(log_salary: str) -> str:
    """Invert the ln(1 + salary) transform. The result can be negative."""
    return f"(exp({log_salary}) - 1)"


def clip_at_zero(salary: str) -> str:
    """Clip negative salaries to 0, preserving nulls."""
    return f"IF({salary} < 0, 0D, {salary})"


def served_salary(log_salary: str) -> str:
    """Convert a log-scale prediction to a non-negative salary."""
    return clip_at_zero(salary_from_log(log_salary))


def fixed_salary_band(salary: str) -> str:
    """Bucket a salary as Low, Medium or High by fixed thresholds, for use without a reference dataset."""
    return (
        f"CASE WHEN {salary} < {MEDIUM_SALARY_THRESHOLD} THEN 'Low' WHEN {salary} < {HIGH_SALARY_THRESHOLD} THEN 'Medium' "
        f"WHEN {salary} IS NOT NULL THEN 'High' END"
    )


def quartile_salary_band(salary: str, q1: float | None, q3: float | None) -> str:
    """Bucket a salary against the interquartile range of placed students; N/A if either quartile is missing."""
    if q1 is None or q3 is None:
        return "'N/A'"
    return (
        f"CASE WHEN {salary} < {literal(q1)} THEN 'Below Typical Placed Range' "
        f"WHEN {salary} > {literal(q3)} THEN 'Above Typical Placed Range' ELSE 'Within Typical Placed Range' END"
    )
