"""Streaming jobs that compute run metrics from incoming predictions and a leaderboard from logged metrics."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.experiments import EXPERIMENTS
from cohortlens.functions.metrics import HAS_BINARY_LABELS
from cohortlens.functions.sql import is_in
from cohortlens.operators.evaluation import confusion_metrics
from cohortlens.operators.ordering import newest, top_n_per_group
from cohortlens.plans.runs import (
    ENTRY_VERSION,
    HAS_METRIC_VALUE,
    RUN_ORDER,
    TEST_SCORE_NAME,
    best_first,
    finished_runs,
)
from cohortlens.session import get_broadcast_keys, resolve_output_folder
from cohortlens.sources.store import Table
from cohortlens.streaming.runner import AVAILABLE_NOW, Pace

N_BEST_RUNS = 3

_MODEL_KIND = ("experiment", "model_name")


def running_metrics_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain ``running_metrics``: each run's confusion matrix counts and metrics over deduplicated predictions."""
    predictions = (
        trigger.table(spark, data_dir, "class_predictions")
        .filter(HAS_BINARY_LABELS)
        .drop("y_proba")
        .dropDuplicates(["run_id", "student_id"])
    )
    metrics = confusion_metrics(predictions, ["run_id"])
    return trigger.keep_aggregate(
        metrics,
        ["run_id"],
        f"{resolve_output_folder(spark, output_dir)}/running_metrics",
    )


def best_runs_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain ``best_runs``: the top three finished runs by latest test score for each experiment and model.

    A batch's runs are usually ranked only against the current leaderboard. Every run's score is still stored,
    because correcting a top run's score can move any other run onto the leaderboard.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    get_latest_scores = partial(
        newest, keys=["run_id", "metric_name"], version=ENTRY_VERSION
    )
    scores = Table(spark, f"{output_dir}/run_scores", merge=get_latest_scores)
    leaderboard = Table(spark, f"{output_dir}/best_runs")
    runs = finished_runs(spark, data_dir).filter("model_name IS NOT NULL")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        candidates = scores.append(get_latest_scores(batch), batch_id).read()
        if (
            leaderboard.exists()
            and batch.join(leaderboard.read(), "run_id", "left_semi").isEmpty()
        ):
            run_ids = get_broadcast_keys(
                batch.select("run_id").union(leaderboard.read().select("run_id")),
                "run_id",
            )
            candidates = (
                candidates
                if run_ids is None
                else candidates.join(run_ids, "run_id", "left_semi")
            )
        scored_runs = (
            runs.join(candidates, "run_id")
            .filter(f"metric_name = {TEST_SCORE_NAME}")
            .withColumnRenamed("metric_value", "score")
        )
        top_runs = top_n_per_group(
            scored_runs,
            _MODEL_KIND,
            [F.expr(best_first("score")), *RUN_ORDER],
            N_BEST_RUNS,
            "run_rank",
        )
        leaderboard.replace(
            top_runs.select(*_MODEL_KIND, "run_rank", "run_id", "score")
        )

    is_test_score = is_in(
        "metric_name", (experiment.test_score for experiment in EXPERIMENTS)
    )
    stream = trigger.table(spark, data_dir, "run_metrics").filter(
        f"{is_test_score} AND {HAS_METRIC_VALUE}"
    )
    return trigger.keep_table(stream, leaderboard, process_batch)
