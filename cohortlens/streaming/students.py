"""Streaming jobs that ingest student CSV exports and incrementally update campus overview cards."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState

from cohortlens.functions.sql import named
from cohortlens.functions.validity import HAS_STATUS, finite_or_null
from cohortlens.schema import INPUT_NAMES, OUTCOME_NAMES
from cohortlens.session import cached, run_in_parallel, resolve_output_folder
from cohortlens.sources.csv_exports import (
    DELIVERY_ORDER,
    LINE_KEY,
    file_headers,
    number_lines,
    parse_lines,
    rejected_lines,
    scan_text,
)
from cohortlens.sources.store import Table
from cohortlens.streaming.runner import AVAILABLE_NOW, Pace

# Consecutive IDs are bucketed under one state key, because each key that a batch touches costs a Python call.
IDS_PER_STATE = 128

_STATE_SCHEMA = "student_id array<bigint>, changed array<bigint>, update_id array<bigint>, record array<string>"
_CARD_RECORD = f"struct(campus_id, placement_status, {finite_or_null('salary_package_lpa')} AS salary)"
_CARD_SCHEMA = "campus_id bigint, placement_status int, salary double"
# Each student's contribution to the campus totals.
_CONTRIBUTIONS = {
    "n_records": "1",
    "n_placed": "IF(placement_status = 1, 1, 0)",
    "n_decided": f"IF({HAS_STATUS}, 1, 0)",
    "n_salaries": "IF(salary IS NOT NULL, 1, 0)",
    "salaries": "salary",
    "n_placed_salaries": "IF(placement_status = 1 AND salary IS NOT NULL, 1, 0)",
    "placed_salaries": "IF(placement_status = 1, salary, NULL)",
}
# Salaries are summed per order of magnitude, so that retracting an extreme outlier leaves no rounding error.
_TOTALS_KEY = {"campus_id": "campus_id", "magnitude": "floor(log10(abs(salary)) / 3)"}


def csv_ingest_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert each student's latest delivered record into ``delivered_students`` from a stream of CSV lines."""
    unique_lines = trigger.table(spark, data_dir, "student_csv_lines").dropDuplicates(
        list(LINE_KEY)
    )
    return _upsert_delivered_students(
        unique_lines,
        lambda batch: batch,
        resolve_output_folder(spark, output_dir),
        trigger,
    )


def watch_csv_folder(
    spark: SparkSession, csv_dir: str, output_dir: str, trigger: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Ingest CSV files into ``delivered_students`` as they arrive in a folder. Each file name is loaded once."""
    return _upsert_delivered_students(
        scan_text(trigger.reader(spark), csv_dir), number_lines, output_dir, trigger
    )


def _upsert_delivered_students(
    stream: DataFrame,
    to_lines: Callable[[DataFrame], DataFrame],
    output_dir: str,
    trigger: Pace,
) -> DataFrame:
    spark = stream.sparkSession
    students = Table(
        spark, f"{output_dir}/delivered_students", merge=_get_latest_deliveries
    )
    quarantine = Table(spark, f"{output_dir}/delivered_quarantine")
    headers = Table(spark, f"{output_dir}/delivered_headers")

    def add_prior_lines(new_lines: DataFrame) -> DataFrame:
        """Add stored headers and quarantined lines whose header just arrived, since a file may span batches."""
        if not headers.exists():
            return new_lines
        stored_headers = headers.read().join(
            new_lines.select("file_id").distinct(), "file_id", "left_semi"
        )
        pending_lines = (
            quarantine.read()
            .where("reason = 'no_header'")
            .join(new_lines.where("line_no = 1"), "file_id", "left_semi")
        )
        return new_lines.unionByName(stored_headers).unionByName(
            pending_lines.drop("reason")
        )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(to_lines(batch)) as new_lines:
            lines = add_prior_lines(new_lines)
            with cached(parse_lines(lines, file_headers(lines))) as parsed:
                records = _get_latest_deliveries(
                    parsed.where("reason IS NULL").selectExpr("*", "1L AS n_lines")
                )
                run_in_parallel(
                    spark,
                    lambda: students.append(records, batch_id),
                    lambda: quarantine.append(rejected_lines(parsed), batch_id),
                )
            headers.append(new_lines.where("line_no = 1"), batch_id)

    delivered_students = trigger.keep_table(stream, students, process_batch)
    return delivered_students.select(
        "student_id", *LINE_KEY, "n_lines", *INPUT_NAMES, *OUTCOME_NAMES
    )


def _get_latest_deliveries(records: DataFrame) -> DataFrame:
    order_columns = ", ".join(DELIVERY_ORDER)
    value_columns = ", ".join((*INPUT_NAMES, *OUTCOME_NAMES))
    aggregations = named(
        n_lines="sum(n_lines)",
        last=f"max_by(struct({order_columns}, {value_columns}), struct({order_columns}))",
    )
    return (
        records.groupBy("student_id")
        .agg(*aggregations)
        .select("student_id", "n_lines", "last.*")
    )


def overview_cards_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain ``campus_cards`` as student records are inserted or updated.

    Each student's current record is held in keyed state, initialized by streaming ``students`` once. Each batch emits
    retractions for replaced records and insertions for new ones, and only these deltas update the campus totals.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    totals = Table(spark, f"{output_dir}/campus_totals", merge=_sum_contributions)
    cards = Table(spark, f"{output_dir}/campus_cards")

    def read_versions(
        table_name: str, changed_expr: str, update_id_expr: str
    ) -> DataFrame:
        keys = named(
            id_range=f"student_id DIV {IDS_PER_STATE}", student_id="student_id"
        )
        record_columns = named(
            changed=changed_expr,
            update_id=update_id_expr,
            record=f"to_json({_CARD_RECORD})",
        )
        return trigger.table(spark, data_dir, table_name).select(*keys, *record_columns)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        totals.append(
            _aggregate_signed_records(
                batch.withColumn("record", F.from_json("record", _CARD_SCHEMA))
            ),
            batch_id,
        )
        cards.replace(_build_campus_cards(totals.read()))

    # Initial records sort before all updates, and updates with a null timestamp sort before timestamped ones.
    initial_records = read_versions("students", f"{-(2**63)}L", "0L")
    updates = read_versions(
        "student_updates",
        f"coalesce(unix_micros(changed_at), {1 - 2**63}L)",
        "update_id",
    )
    # Deduplicate to the latest version map-side, so that frequently updated students don't skew the shuffle.
    deduplicated_updates = updates.mapInPandas(
        lambda frames: map(_get_latest_versions, frames), updates.schema
    )
    deltas = (
        initial_records.union(deduplicated_updates)
        .groupBy("id_range")
        .applyInPandasWithState(
            _update_student_state,
            "record string, sign int",
            _STATE_SCHEMA,
            "append",
            "NoTimeout",
        )
    )
    return trigger.keep_table(deltas, cards, process_batch)


def _get_latest_versions(versions: pd.DataFrame) -> pd.DataFrame:
    return versions.sort_values(["changed", "update_id"]).drop_duplicates(
        "student_id", keep="last"
    )


def _update_student_state(
    _: tuple, frames: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Store each student's latest version, emitting replaced records with ``sign`` -1 and new ones with ``sign`` 1."""
    old_state = (
        {version[0]: tuple(version) for version in zip(*state.get)}
        if state.exists
        else {}
    )
    new_state = dict(old_state)
    for frame in frames:
        for version in zip(
            *(
                frame[name].tolist()
                for name in ("student_id", "changed", "update_id", "record")
            )
        ):
            new_state[version[0]] = max(version, new_state.get(version[0], version))
    state.update(tuple(map(list, zip(*new_state.values()))))
    old = set(old_state.values())
    new = set(new_state.values())
    deltas = [
        (version[-1], sign)
        for sign, versions in ((-1, old - new), (1, new - old))
        for version in versions
    ]
    if deltas:
        yield pd.DataFrame(deltas, columns=["record", "sign"])


def _aggregate_signed_records(deltas: DataFrame) -> DataFrame:
    amounts = {name: f"sign * {amount}" for name, amount in _CONTRIBUTIONS.items()}
    return _sum_contributions(
        deltas.select("sign", "record.*").select(named(**_TOTALS_KEY, **amounts))
    )


def _sum_contributions(amounts: DataFrame) -> DataFrame:
    return amounts.groupBy(*_TOTALS_KEY).agg(
        *named(**{name: f"sum({name})" for name in _CONTRIBUTIONS})
    )


def _build_campus_cards(totals: DataFrame) -> DataFrame:
    aggregations = named(
        total_records="sum(n_records)",
        n_placed="sum(n_placed)",
        placement_rate_pct="try_divide(100 * sum(n_placed), sum(n_decided))",
        avg_salary_overall="try_divide(sum(salaries), sum(n_salaries))",
        avg_salary_placed="IF(sum(n_placed) = 0, 0D, try_divide(sum(placed_salaries), sum(n_placed_salaries)))",
    )
    return totals.where("n_records > 0").groupBy("campus_id").agg(*aggregations)
