"""Classification and regression metrics for any number of models at once.

Classification input has ``y_true``, ``y_pred`` and ``y_proba``; regression input has ``actual_lpa`` and
``pred_log``. ``keys`` are the grouping columns that identify each model.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.labels import salary_from_log
from cohortlens.functions.metrics import (
    CONFUSION_CELLS,
    CONFUSION_METRICS,
    confusion_counts,
    safe_divide,
)
from cohortlens.functions.sql import literal, named
from cohortlens.operators.ordering import window_totals, with_running_totals
from cohortlens.operators.skew import lookup_join
from cohortlens.session import checkpoint

BINS_PER_LOGIT = 2_048
MAX_LOGIT = 24

_CLASS_COUNTS = {
    "pos": "count_if(y_true = 1 AND y_proba IS NOT NULL)",
    "neg": "count_if(y_true = 0 AND y_proba IS NOT NULL)",
}
_CLASS_SIZES = {"n_positive": "sum(pos)", "n_negative": "sum(neg)"}
_HAS_BOTH_CLASSES = "n_positive > 0 AND n_negative > 0"
_N_PAIRS = "(double(sum(pos)) * sum(neg))"
_AUC_EXPRS = {
    "roc_auc": f"try_divide(sum(neg * (pos_running - pos / 2)), {_N_PAIRS})",
    "pr_auc": safe_divide(
        "sum(pos * try_divide(pos_running, pos_running + neg_running))", "sum(pos)"
    ),
}


def threshold_counts(
    predictions: DataFrame, keys: Sequence[str], sliced: bool = True, **aggregates: str
) -> DataFrame:
    """Return ``pos`` and ``neg`` counts per distinct ``y_proba``, with running totals by descending probability.

    Set ``sliced=False`` to skip range partitioning when every group is known to fit in one task.
    """
    counts = predictions.groupBy(*keys, "y_proba").agg(
        *named(**_CLASS_COUNTS, **aggregates)
    )
    window_args = keys, [F.desc("y_proba")], list(_CLASS_COUNTS)
    return (
        with_running_totals(counts, *window_args)
        if sliced
        else counts.withColumns(window_totals(*window_args))
    )


def confusion_metrics(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute confusion counts and the five metrics derived from them. Supports streaming DataFrames."""
    return (
        predictions.groupBy(*keys)
        .agg(*named(**confusion_counts()))
        .select("*", *named(**CONFUSION_METRICS))
    )


def evaluate_classifiers(
    predictions: DataFrame, keys: Sequence[str], sliced: bool = True
) -> DataFrame:
    """Compute confusion counts and all seven classification metrics exactly.

    ROC AUC gives ties half credit, and average precision is not interpolated. Rows with a null
    probability are included in the confusion counts but excluded from both AUC metrics.
    """
    cell_sums = {cell: f"sum({cell})" for cell in CONFUSION_CELLS}
    return (
        threshold_counts(predictions, keys, sliced, **confusion_counts())
        .groupBy(*keys)
        .agg(*named(**cell_sums, **_AUC_EXPRS))
        .select(*keys, *cell_sums, *named(**CONFUSION_METRICS), *_AUC_EXPRS)
    )


def exact_auc_metrics(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute class counts, exact ROC AUC and average precision for groups that contain both classes."""
    metrics = (
        threshold_counts(predictions, keys)
        .groupBy(*keys)
        .agg(*named(**_CLASS_SIZES, **_AUC_EXPRS))
    )
    return metrics.filter(_HAS_BOTH_CLASSES)


def approx_auc_metrics(
    predictions: DataFrame, keys: Sequence[str], roc_error: float, pr_error: float
) -> DataFrame:
    """Approximate ``exact_auc_metrics``, keeping ROC AUC and average precision within the given tolerances.

    Probabilities are counted in fixed log-odds bins instead of being sorted. Only the order within a bin
    is lost, which bounds the error of each estimate. The rare groups whose probabilities are too tightly
    clustered to meet the tolerances fall back to exact evaluation.
    """
    log_odds = f"IF(y_proba = 1, {MAX_LOGIT}, coalesce(ln(try_divide(y_proba, 1 - y_proba)), -{MAX_LOGIT}))"
    bin_no = f"floor(least(greatest({log_odds}, -{MAX_LOGIT}), {MAX_LOGIT}) * {BINS_PER_LOGIT})"
    bins = predictions.groupBy(*keys, *named(bin_no=bin_no)).agg(
        *named(**_CLASS_COUNTS, unordered="int(min(y_proba) < max(y_proba))")
    )
    # The fixed number of bins caps the rows per group, so a plain window is safe.
    running_totals = bins.withColumns(
        window_totals(keys, [F.desc("bin_no")], list(_CLASS_COUNTS))
    )

    best_precision = "try_divide(pos_running, pos_running + neg_running - neg)"
    worst_precision = "(pos_running - pos + 1) / (pos_running - pos + 1 + neg_running)"
    within_tolerance = (
        f"sum(unordered * (pos / 2) * neg) < {literal(roc_error)} * {_N_PAIRS} AND "
        f"sum(unordered * pos * ({best_precision} - {worst_precision})) < {literal(pr_error)} * sum(pos)"
    )
    agg_exprs = named(**_CLASS_SIZES, **_AUC_EXPRS, close=within_tolerance)
    estimates = checkpoint(
        running_totals.groupBy(*keys).agg(*agg_exprs).filter(_HAS_BOTH_CLASSES)
    )
    accepted_estimates = estimates.filter("close").drop("close")
    fallback_keys = estimates.filter("NOT close").select(*keys)
    if fallback_keys.isEmpty():
        return accepted_estimates
    join_key = F.struct(*keys).alias("group")
    fallback_df = lookup_join(
        predictions.select("*", join_key),
        fallback_keys.select(join_key),
        "group",
        "y_proba",
        "left_semi",
    )
    return accepted_estimates.unionByName(exact_auc_metrics(fallback_df, keys))


def evaluate_regressors(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``n_rows``, MAE, MSE, RMSE and R2 on the salary scale; R2 is null when all true salaries are equal."""
    errors = predictions.select(
        *keys, "actual_lpa", *named(error=f"{salary_from_log('pred_log')} - actual_lpa")
    )
    mse = "avg(error * error)"
    return errors.groupBy(*keys).agg(
        *named(
            n_rows="count(*)",
            # Cap MAE at RMSE: floating-point rounding could push it higher when all errors are equal.
            mae=f"least(avg(abs(error)), sqrt({mse}))",
            mse=mse,
            rmse=f"sqrt({mse})",
            r2=f"IF(min(actual_lpa) < max(actual_lpa), 1 - try_divide({mse}, var_pop(actual_lpa)), NULL)",
        )
    )
