"""Derived feature expressions. Null inputs propagate, and counts are summed as 64-bit integers."""

from __future__ import annotations

from collections.abc import Mapping

from cohortlens.functions.sql import literal
from cohortlens.schema import INPUT_NAMES, NUMERIC_INPUTS

_SSC = "ssc_percentage"
_HSC = "hsc_percentage"
_DEGREE = "degree_percentage"
_CGPA = "cgpa"
_TECH = "technical_skill_score"
_SOFT = "soft_skill_score"
_INTERNS = "bigint(internship_count)"
_PROJECTS = "bigint(live_projects)"
_CERTS = "bigint(certifications)"
_MONTHS = "bigint(work_experience_months)"

_SKILL_TOTAL = f"({_TECH} + {_SOFT})"
_AVG_SKILL = f"({_SKILL_TOTAL} / 2)"
_AVG_ACADEMIC = f"(({_SSC} + {_HSC} + {_DEGREE} + {_CGPA} * 10) / 4)"

# The ten derived features as computed at training time.
TRAINING_FORMULAS = {
    "improvement_degree": f"{_DEGREE} - {_HSC}",
    "improvement_cgpa": f"{_CGPA} * 10 - {_DEGREE}",
    "avg_skill": _AVG_SKILL,
    "skill_score_total": _SKILL_TOTAL,
    "avg_academic": _AVG_ACADEMIC,
    "weighted_score": f"0.2D * {_SSC} + 0.2D * {_HSC} + 0.3D * {_DEGREE} + 0.3D * ({_CGPA} * 10)",
    "total_experience": f"{_INTERNS} + {_PROJECTS} + {_CERTS} + {_MONTHS}",
    "academic_skill": f"{_AVG_ACADEMIC} * {_AVG_SKILL} / 100",
    "skill_experience": f"{_SKILL_TOTAL} * (1 + {_INTERNS} + {_PROJECTS})",
    "employability_score": (
        f"0.35D * {_TECH} + 0.25D * {_SOFT} + 0.15D * {_INTERNS} + 0.15D * {_PROJECTS} + 0.10D * {_CERTS}"
    ),
}

# Features as computed by the prediction form. Three of the five differ from the training formula of the same name.
FORM_FORMULAS = {
    "avg_skill": _AVG_SKILL,
    "academic_skill": f"({_SSC} + {_HSC} + {_DEGREE}) / 3",
    "improvement_cgpa": f"{_CGPA} - {_DEGREE} / 10",
    "improvement_degree": TRAINING_FORMULAS["improvement_degree"],
    "skill_experience": f"{_INTERNS} + {_PROJECTS} + {_CERTS}",
}

LOG_SALARY = "log1p(salary_package_lpa)"


def feature_value(feature: str, formulas: Mapping[str, str] = TRAINING_FORMULAS) -> str:
    """Build a double expression for a numeric input, derived feature or one-hot indicator such as ``gender=Male``.

    Derived features missing from ``formulas`` fall back to the training formulas.
    """
    column, is_indicator, category = feature.partition("=")
    if is_indicator and column in INPUT_NAMES:
        return f"IF({column} = {literal(category)}, 1D, 0D)"
    if feature in NUMERIC_INPUTS:
        return f"double({feature})"
    if feature in TRAINING_FORMULAS:
        return f"double({formulas.get(feature, TRAINING_FORMULAS[feature])})"
    raise ValueError(
        f"{feature!r} is neither a numeric input, a derived feature nor an indicator"
    )
