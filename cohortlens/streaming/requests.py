"""Streaming jobs that score prediction requests, monitor their volume and compare predictions with outcomes."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cohortlens.experiments import CLASSIFICATION
from cohortlens.functions.labels import (
    choice_or_default,
    fixed_salary_band,
    predicted_status,
)
from cohortlens.functions.sql import MICROS_PER_HOUR, literal, named, utc_date
from cohortlens.functions.validity import HAS_STATUS, IS_VALID, ALL_INPUTS_ALLOWED
from cohortlens.ml.scoring import ServedModels
from cohortlens.operators.asof import join_next_event
from cohortlens.operators.ordering import first_by
from cohortlens.plans.serving import load_served_model
from cohortlens.session import (
    cached,
    run_in_parallel,
    get_broadcast_keys,
    resolve_output_folder,
)
from cohortlens.sources.store import Table
from cohortlens.sources.tables import table_path
from cohortlens.streaming.runner import AVAILABLE_NOW, Pace

PREDICTION_TASKS = ("Classification", "Regression")
LATE_AFTER_HOURS = 1
OUTCOME_WITHIN_HOURS = 720
# The HyperLogLog sketch of distinct students uses 2**15 registers, for a standard error of 0.6%.
SKETCH_BITS = 15

_SUBMISSION_COLUMNS = ("student_id", "request_id", "submitted_at", "predicted_status")
_OUTCOME_COLUMNS = ("student_id", "changed_at", "update_id", "actual_status")


def request_scoring_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Append each submission to ``scored_requests`` exactly once: scored if it is valid, else marked as rejected."""
    models = ServedModels.load(spark, table_path(data_dir, "saved_models"))
    requests = trigger.table(spark, data_dir, "prediction_requests").select(
        "*", *named(is_valid=IS_VALID)
    )
    score_exprs = {name: f"IF(is_valid, {name}, NULL)" for name in ServedModels.COLUMNS}
    results = (
        models.score(requests)
        .select(
            "request_id",
            *named(outcome="IF(is_valid, 'scored', 'rejected')", **score_exprs),
        )
        .dropDuplicates(["request_id"])
        .select("*", *named(salary_band=fixed_salary_band("salary_lpa")))
    )
    path = f"{resolve_output_folder(spark, output_dir)}/scored_requests"
    trigger.run(
        spark,
        results.writeStream.format("parquet").option("path", path),
        f"{path}/_checkpoint",
    )
    return spark.read.schema(results.schema).parquet(path)


def request_monitor_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain ``daily_requests``: total, invalid, late and approximate distinct student counts by UTC day and task."""
    derived_columns = named(
        request_day=utc_date("submitted_at"),
        task_group=choice_or_default("prediction_task", PREDICTION_TASKS, "Other"),
        is_valid=IS_VALID,
        is_late=f"NOT {_within_hours('submitted_at', 'received_at', LATE_AFTER_HOURS)}",
    )
    aggregations = named(
        n_requests="count(*)",
        n_invalid="count_if(NOT is_valid)",
        n_late="count_if(is_late)",
        approx_students=f"hll_sketch_estimate(hll_sketch_agg(student_id, {SKETCH_BITS}))",
    )
    keys = ["request_day", "task_group"]
    daily_counts = (
        trigger.table(spark, data_dir, "prediction_requests")
        .filter("submitted_at IS NOT NULL")
        .select("request_id", "student_id", *derived_columns)
        .dropDuplicates(["request_id"])
        .groupBy(keys)
        .agg(*aggregations)
    )
    return trigger.keep_aggregate(
        daily_counts, keys, f"{resolve_output_folder(spark, output_dir)}/daily_requests"
    )


def request_outcome_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain ``request_outcomes``: each valid submission's prediction and the student's next outcome within 30 days.

    A stream-stream join would pair every submission of a very active student with every outcome. Instead, both
    sides are persisted, and each micro-batch looks up the next outcome only for the students that it contains.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    submissions = (
        trigger.table(spark, data_dir, "prediction_requests")
        .filter(
            f"student_id IS NOT NULL AND submitted_at IS NOT NULL AND {ALL_INPUTS_ALLOWED}"
        )
        .withColumn(
            "p_placed", load_served_model(spark, data_dir, CLASSIFICATION).output()
        )
        .select("*", *named(predicted_status=predicted_status("p_placed")))
        .select(*_SUBMISSION_COLUMNS)
    )
    outcomes = (
        trigger.table(spark, data_dir, "student_updates")
        .filter(f"changed_at IS NOT NULL AND {HAS_STATUS}")
        .withColumnRenamed("placement_status", "actual_status")
        .select(*_OUTCOME_COLUMNS)
    )
    history = Table(spark, f"{output_dir}/request_history")
    get_earliest_matches = partial(
        first_by, keys=["request_id"], order=["changed_at", "update_id"]
    )
    matches = Table(spark, f"{output_dir}/request_outcomes", merge=get_earliest_matches)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch.distinct()) as new_events:
            if history.exists():
                prior_events = _filter_relevant_history(history.read(), new_events)
                new_matches = get_earliest_matches(
                    _join_next_outcomes(
                        new_events, prior_events.unionByName(new_events)
                    ).union(_join_next_outcomes(prior_events, new_events))
                )
            else:
                new_matches = _join_next_outcomes(new_events, new_events)
            run_in_parallel(
                spark,
                lambda: matches.append(new_matches, batch_id),
                lambda: history.append(new_events, batch_id),
            )

    events = submissions.unionByName(outcomes, allowMissingColumns=True)
    return trigger.keep_table(events, matches, process_batch).selectExpr(
        "request_id",
        "update_id",
        "predicted_status",
        "actual_status",
        "predicted_status = actual_status AS is_right",
    )


def _filter_relevant_history(history: DataFrame, new_events: DataFrame) -> DataFrame:
    """Filter the history to the new events' join window and, if few enough to broadcast, to their student IDs."""
    event_time = "unix_micros(coalesce(submitted_at, changed_at))"
    window_micros = OUTCOME_WITHIN_HOURS * MICROS_PER_HOUR
    start, end = new_events.selectExpr(
        f"min({event_time}) - {window_micros}", f"max({event_time}) + {window_micros}"
    ).first()
    in_window = f"BETWEEN timestamp_micros({literal(start)}) AND timestamp_micros({literal(end)})"
    candidates = history.filter(f"submitted_at {in_window} OR changed_at {in_window}")
    student_ids = get_broadcast_keys(new_events, "student_id")
    return (
        candidates
        if student_ids is None
        else candidates.join(student_ids, "student_id", "left_semi")
    )


def _join_next_outcomes(left_events: DataFrame, right_events: DataFrame) -> DataFrame:
    """As-of join submissions in ``left_events`` to their next outcome in ``right_events`` within the outcome window."""
    outcomes = right_events.filter("update_id IS NOT NULL").select(*_OUTCOME_COLUMNS)
    submissions = left_events.filter("request_id IS NOT NULL").select(
        *_SUBMISSION_COLUMNS
    )
    matched = join_next_event(
        submissions, outcomes, "student_id", "submitted_at", "changed_at"
    )
    return matched.filter(
        _within_hours("submitted_at", "changed_at", OUTCOME_WITHIN_HOURS)
    )


def _within_hours(start: str, end: str, hours: int) -> str:
    return f"(unix_micros({end}) - unix_micros({start}) <= {hours * MICROS_PER_HOUR})"
