"""Evaluation reports for past runs, computed from their stored test predictions.

Predictions are deduplicated and invalid ones are ignored. The data may be heavily skewed towards one
run; such a run is never sorted or collected in a single task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from cohortlens.experiments import CLASSIFICATION
from cohortlens.functions.labels import (
    choice_or_default,
    fixed_salary_band,
    label_or_code,
    predicted_status,
    served_salary,
)
from cohortlens.functions.metrics import (
    CONFUSION_CELLS,
    F1,
    F1_AS_FRACTION,
    HAS_BINARY_LABELS,
    IS_VALID_PROBABILITY,
    IS_VALID_SALARY_PAIR,
    safe_divide,
)
from cohortlens.functions.sql import literal, named
from cohortlens.functions.validity import VALID_WITH_STATUS
from cohortlens.operators.calibration import isotonic_steps
from cohortlens.operators.evaluation import (
    confusion_metrics,
    approx_auc_metrics,
    evaluate_classifiers,
    evaluate_regressors,
    threshold_counts,
)
from cohortlens.operators.ordering import window_totals
from cohortlens.operators.skew import transform_by_group_size, lookup_join
from cohortlens.plans.runs import finished_runs, of_latest_run
from cohortlens.schema import CATEGORIES, ENGINEERED_FEATURES, ORIGINAL_FEATURES
from cohortlens.sources.tables import read_predictions, read_table

ROC_AUC_ERROR = 0.005
PR_AUC_ERROR = 0.01

_RANKABLE = f"y_true IN (0, 1) AND {IS_VALID_PROBABILITY}"
_RANKED_COLUMNS = ("y_true", "y_proba")


def compute_classifier_metrics(
    spark: SparkSession, data_dir: str, predicate: str
) -> DataFrame:
    """Compute confusion counts and seven metrics per run, filtered by ``predicate``. AUCs skip invalid probabilities."""
    columns = (
        "y_true",
        "y_pred",
        f"IF({IS_VALID_PROBABILITY}, y_proba, NULL) AS y_proba",
    )
    return _evaluate_per_run(spark, data_dir, predicate, columns, evaluate_classifiers)


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion counts and all seven metrics exactly for each classification run."""
    return compute_classifier_metrics(
        spark, data_dir, f"{HAS_BINARY_LABELS} AND {IS_VALID_PROBABILITY}"
    )


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MAE, MSE, RMSE and R2 for each regression run, converting log predictions back to salary units."""
    return evaluate_regressors(_read_salary_pairs(spark, data_dir), ["run_id"])


def roc_pr_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's ROC and precision-recall curves, with one point per distinct probability (no downsampling)."""
    return _evaluate_per_run(
        spark, data_dir, _RANKABLE, _RANKED_COLUMNS, threshold_counts
    ).select(
        "run_id",
        *named(
            threshold="y_proba",
            tp="pos_running",
            fp="neg_running",
            recall_class_1="try_divide(pos_running, pos_total)",
            false_positive_rate="try_divide(neg_running, neg_total)",
            precision_class_1="pos_running / (pos_running + neg_running)",
        ),
    )


def best_f1_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the threshold that maximises each run's class-1 F1 (highest on ties) and the default threshold's F1."""
    thresholds = (
        _evaluate_per_run(spark, data_dir, _RANKABLE, _RANKED_COLUMNS, threshold_counts)
        .filter("pos_total > 0")
        .select(
            "*",
            *named(tp="pos_running", fp="neg_running", fn="pos_total - pos_running"),
        )
    )
    default_pred = predicted_status("y_proba")
    # Lowering the threshold past only negatives never raises F1, so consider only thresholds that add a positive.
    agg_exprs = named(
        best=f"max_by(struct(y_proba, tp, fp, fn), IF(pos > 0, struct({F1_AS_FRACTION}, y_proba), NULL))",
        default_f1=safe_divide(
            f"2 * sum({default_pred} * pos)", f"sum(pos + {default_pred} * (pos + neg))"
        ),
    )
    return (
        thresholds.groupBy("run_id")
        .agg(*agg_exprs)
        .select("run_id", "best.*", "default_f1")
        .select(
            "run_id",
            *named(best_threshold="y_proba", best_f1=F1),
            "tp",
            "fp",
            "fn",
            "default_f1",
        )
    )


def approx_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ROC AUC within 0.005 and average precision within 0.01, binning probabilities to avoid a sort."""
    return approx_auc_metrics(
        _read_rankable_predictions(spark, data_dir),
        ["run_id"],
        ROC_AUC_ERROR,
        PR_AUC_ERROR,
    )


def probability_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an isotonic step function per run from probabilities, which class weights bias, to actual placement rates."""
    return isotonic_steps(_read_rankable_predictions(spark, data_dir), "run_id")


def classification_metrics_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's metrics by gender, grouping unrecognised genders and unmatched students as ``Unknown``."""
    genders = read_table(spark, data_dir, "students").select("student_id", "gender")
    predictions = (
        read_predictions(
            spark,
            data_dir,
            "class_predictions",
            "y_true",
            "y_pred",
            where=HAS_BINARY_LABELS,
        )
        .join(genders, "student_id", "left")
        .select(
            "*",
            *named(
                gender_group=choice_or_default(
                    "gender", CATEGORIES["gender"], "Unknown"
                )
            ),
        )
    )
    return confusion_metrics(predictions, ["run_id", "gender_group"]).selectExpr(
        "run_id",
        "gender_group",
        *CONFUSION_CELLS,
        "(tp + fp) / (tp + fp + tn + fn) AS predicted_rate",
        "accuracy",
        "precision_class_1",
        "recall_class_1",
        "f1_class_1",
    )


def salary_error_by_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bias, error and band agreement of the salaries each run would serve, grouped by actual salary band."""
    predictions = _read_salary_pairs(spark, data_dir).select(
        "run_id", "actual_lpa", *named(served=served_salary("pred_log"))
    )
    error = "(served - actual_lpa)"
    return predictions.groupBy(
        "run_id", *named(actual_band=fixed_salary_band("actual_lpa"))
    ).agg(
        *named(
            n_rows="count(*)",
            n_same_band=f"count_if({fixed_salary_band('served')} = {fixed_salary_band('actual_lpa')})",
            mean_error=f"avg({error})",
            mae=f"avg(abs({error}))",
            rmse=f"sqrt(avg({error} * {error}))",
        )
    )


def feature_set_paired_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the latest original- and engineered-feature runs per job and classifier on the students they share."""
    feature_sets = {
        "original_run_id": ORIGINAL_FEATURES,
        "engineered_run_id": ENGINEERED_FEATURES,
    }
    latest_run_exprs = {
        alias: of_latest_run("run_id", f"feature_set = {literal(name)}")
        for alias, name in feature_sets.items()
    }
    runs = finished_runs(spark, data_dir, CLASSIFICATION)
    run_pairs = (
        runs.groupBy("job_id", "model_name").agg(*named(**latest_run_exprs)).dropna()
    )
    pair_lookup = run_pairs.selectExpr(
        "original_run_id",
        "explode(array(original_run_id, engineered_run_id)) AS run_id",
    )

    # A single aggregation aligns the two runs' predictions and deduplicates them, avoiding a self-join.
    correctness_exprs = named(
        original="bool_or(y_pred = y_true) FILTER (WHERE run_id = original_run_id)",
        engineered="bool_or(y_pred = y_true) FILTER (WHERE run_id != original_run_id)",
    )
    comparison_exprs = {
        "both_right": "count_if(original AND engineered)",
        "only_original_right": "count_if(original AND NOT engineered)",
        "only_engineered_right": "count_if(engineered AND NOT original)",
        "both_wrong": "count_if(NOT original AND NOT engineered)",
        "accuracy_gain": "avg(int(engineered) - int(original))",
    }
    predictions = read_table(spark, data_dir, "class_predictions").filter(
        HAS_BINARY_LABELS
    )
    comparison_df = (
        lookup_join(predictions, pair_lookup, "run_id", spread_by="student_id")
        .groupBy("original_run_id", "student_id")
        .agg(*correctness_exprs)
        .dropna()
        .groupBy("original_run_id")
        .agg(*named(**comparison_exprs))
    )
    return run_pairs.join(comparison_df, "original_run_id").select(
        *run_pairs.columns, *comparison_exprs
    )


def predicted_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each run's predictions per label, ranked by descending frequency. Unknown codes are reported as is."""
    counts = (
        read_predictions(
            spark, data_dir, "class_predictions", "y_pred", where="y_pred IS NOT NULL"
        )
        .groupBy("run_id", "y_pred")
        .agg(
            *named(
                placement_label=label_or_code("y_pred"),
                n_students="count(*)",
                label="1",
            )
        )
    )
    order = [counts["n_students"].desc(), "placement_label"]
    return counts.withColumns(
        window_totals(["run_id"], order, ["n_students", "label"])
    ).select(
        "run_id",
        "placement_label",
        "n_students",
        *named(
            share_pct="100 * n_students / n_students_total",
            label_rank="int(label_running)",
        ),
    )


def holdout_balance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size and placement rate of each run's test and training sets, reconstructed from its holdout IDs.

    Training counts are the labelled totals minus the test counts, which avoids a cross join of runs and students.
    """
    labelled_students = (
        read_table(spark, data_dir, "students")
        .filter(VALID_WITH_STATUS)
        .select("student_id", "placement_status")
    )
    n_labelled, n_placed = labelled_students.selectExpr(
        "count(*)", "count_if(placement_status = 1)"
    ).first()
    test_count_exprs = named(
        n_test="count(placement_status)",
        n_test_placed="count_if(placement_status = 1)",
        n_unmatched="count_if(placement_status IS NULL)",
    )
    return (
        read_predictions(spark, data_dir, "class_predictions", where="true")
        .join(labelled_students, "student_id", "left")
        .groupBy("run_id")
        .agg(*test_count_exprs)
        .selectExpr(
            "run_id",
            "n_test",
            f"{n_labelled} - n_test AS n_train",
            "n_unmatched",
            "try_divide(n_test_placed, n_test) AS test_rate",
            f"try_divide({n_placed} - n_test_placed, {n_labelled} - n_test) AS train_rate",
        )
    )


def _evaluate_per_run(
    spark: SparkSession,
    data_dir: str,
    predicate: str,
    columns: Sequence[str],
    evaluate: Callable[..., DataFrame],
) -> DataFrame:
    """Apply a sort-based operator to each run's class predictions. Non-skewed runs need only one shuffle in total."""

    def filter_and_deduplicate(df: DataFrame) -> DataFrame:
        return (
            df.filter(predicate).selectExpr("run_id", "student_id", *columns).distinct()
        )

    return transform_by_group_size(
        read_table(spark, data_dir, "class_predictions"),
        "run_id",
        ordinary=lambda df: evaluate(
            filter_and_deduplicate(df), ["run_id"], sliced=False
        ),
        hot=lambda df: evaluate(filter_and_deduplicate(df), ["run_id"]),
    )


def _read_rankable_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_predictions(
        spark, data_dir, "class_predictions", *_RANKED_COLUMNS, where=_RANKABLE
    )


def _read_salary_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_predictions(
        spark,
        data_dir,
        "salary_predictions",
        "actual_lpa",
        "pred_log",
        where=IS_VALID_SALARY_PAIR,
    )
