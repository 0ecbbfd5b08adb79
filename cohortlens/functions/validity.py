"""SQL expressions for missing values, form input validation and each task's training row filter."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from cohortlens.functions.sql import literal, is_in
from cohortlens.schema import INPUTS, Field


def is_finite(number: str) -> str:
    """Check that a number is neither infinite nor NaN, which Spark orders above infinity; null for null input."""
    return f"(abs(double({number})) < double('inf'))"


def finite_or_null(number: str) -> str:
    """Replace NaN and infinite values with null."""
    return f"IF({is_finite(number)}, {number}, NULL)"


def missing_to_null(field: Field) -> str:
    """Normalize a field's missing values, including NaN and infinity, to null."""
    return finite_or_null(field.name) if field.dtype == "double" else field.name


def is_present(field: Field) -> str:
    """Check that a field is not missing. The result is never null."""
    return (
        f"({is_finite(field.name)} IS TRUE)"
        if field.dtype == "double"
        else f"({field.name} IS NOT NULL)"
    )


def is_allowed(field: Field) -> str:
    """Check a form input against its allowed choices or range; null for null input."""
    if field.choices:
        return is_in(field.name, field.choices)
    return f"({field.name} >= {field.low} AND {field.name} <= {field.high})"


def _input_names_where(condition: Callable[[Field], str]) -> str:
    names = ", ".join(
        f"IF({condition(field)}, {literal(field.name)}, NULL)" for field in INPUTS
    )
    return f"concat_ws(',', {names})"


# Keep these as plain conjunctions to allow predicate pushdown to the Parquet scan.
ALL_INPUTS_ALLOWED = " AND ".join(map(is_allowed, INPUTS))
HAS_STATUS = "placement_status IN (0, 1)"
HAS_SALARY = "salary_package_lpa > 0 AND salary_package_lpa < double('inf')"
VALID_WITH_STATUS = f"{ALL_INPUTS_ALLOWED} AND {HAS_STATUS}"
VALID_WITH_SALARY = f"{ALL_INPUTS_ALLOWED} AND {HAS_SALARY}"
PLACED_WITH_SALARY = f"placement_status = 1 AND {is_finite('salary_package_lpa')}"

NULL_NORMALIZED_INPUTS = {field.name: missing_to_null(field) for field in INPUTS}
IS_VALID = f"coalesce({ALL_INPUTS_ALLOWED}, false)"
# Comma-separated names of each row's missing and disallowed inputs, in form order.
INPUT_ERRORS = {
    "missing_inputs": _input_names_where(lambda field: f"NOT {is_present(field)}"),
    "rejected_inputs": _input_names_where(
        lambda field: f"{is_present(field)} AND NOT {is_allowed(field)}"
    ),
}


def fill_missing_inputs(defaults: Mapping[str, str | float]) -> dict[str, str]:
    """Build expressions that impute missing inputs from ``defaults`` and count the imputed values as ``n_filled``."""
    imputed = {
        name: f"coalesce({expr}, {literal(defaults[name])})"
        for name, expr in NULL_NORMALIZED_INPUTS.items()
    }
    return {
        **imputed,
        "n_filled": " + ".join(
            f"int({expr} IS NULL)" for expr in NULL_NORMALIZED_INPUTS.values()
        ),
    }
