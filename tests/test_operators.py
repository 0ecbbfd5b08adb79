"""Tests for the generic operators against brute-force references on skewed inputs."""

import itertools
import math
import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cohortlens.functions.sql import literal
from cohortlens.operators.asof import join_next_event
from cohortlens.operators.correlation import correlations
from cohortlens.operators.encoding import classify_columns
from cohortlens.operators.ordering import with_running_totals
from cohortlens.operators.skew import (
    transform_by_group_size,
    find_hot_keys,
    lookup_join,
)
from cohortlens.operators.splits import holdout_quotas, split_and_fold
from cohortlens.operators.statistics import exact_quantiles, histogram, modes
from cohortlens.session import create_small_df, unless_set
from tests.comparing import assert_same_rows, to_tuples
from tests.tables import INF, NAN, at


def test_running_totals_distribute_hot_key_across_partitions(spark, as_if_large):
    rng = random.Random(0)
    rows = [
        {
            "key": rng.choice([None, None, None, "a", str(n % 40)]),
            "n": n,
            "amount": n % 7,
        }
        for n in range(2_000)
    ]
    result = with_running_totals(
        create_small_df(spark, rows, "key string, n int, amount int"),
        ["key"],
        ["n"],
        ["amount"],
    )

    totals = Counter()
    running_totals = Counter()
    expected = []
    for row in rows:
        totals[row["key"]] += row["amount"]
    for row in rows:
        running_totals[row["key"]] += row["amount"]
        expected.append((*row.values(), running_totals[row["key"]], totals[row["key"]]))
    actual = to_tuples(result.withColumn("task", F.spark_partition_id()))
    assert_same_rows((row[:-1] for row in actual), expected)
    assert max(Counter(row[-1] for row in actual).values()) < len(rows) / 4


def test_find_hot_keys_returns_only_oversized_groups(spark):
    df = spark.range(300_000).selectExpr("IF(id % 3 = 0, -1, id % 1000) AS key")
    assert find_hot_keys(df, "key") == [-1]
    assert find_hot_keys(df.limit(900), "key") == []


def test_quantiles_interpolate_like_numpy(spark, as_if_large):
    rng = np.random.default_rng(0)
    groups = dict(
        enumerate(
            [rng.normal(size=1_001), rng.integers(3, size=400) * 1.0, [7.0], [1.0, 2.0]]
        )
    )
    rows = [
        {"key": key, "x": x} for key, values in groups.items() for x in [*values, None]
    ]
    probabilities = {"low": 0, "q1": 0.25, "median": 0.5, "p99": 0.99, "high": 1}
    result = exact_quantiles(
        create_small_df(spark, rows, "key int, x double"), ["key"], "x", probabilities
    )
    assert_same_rows(
        to_tuples(result),
        [
            (key, *np.quantile(x, [*probabilities.values()]))
            for key, x in groups.items()
        ],
    )


def test_mode_breaks_ties_lexicographically_and_ignores_nulls(spark):
    rows = [{"text": text} for text in ["b", "a", "b", "a", "Z", None, None, None]]
    assert to_tuples(modes(create_small_df(spark, rows, "text string"), ["text"])) == [
        ("text", "a")
    ]


def test_sql_literals_round_trip(spark):
    values = (
        "it's",
        "back\\slash\\",
        "${env:HOME}",
        "100%_\n\x00😀",
        "",
        0.1 + 0.2,
        -INF,
        5e-324,
        -(2**63),
        None,
    )
    assert to_tuples(spark.range(1).selectExpr(*map(literal, values))) == [values]


def test_histogram_of_constant_values_has_one_bin(spark):
    df = create_small_df(spark, [{"x": x} for x in (4.0, 4.0, NAN, None)], "x double")
    assert to_tuples(histogram(df, "x", 30)) == [(0, 4.0, 4.0, 2)]


def test_correlations_handle_large_offsets_constants_and_non_finite_values(spark):
    rng = np.random.default_rng(0)
    pdf = pd.DataFrame({"x": np.sort(rng.normal(size=500)), "constant": 0.1})
    pdf["far"] = 1e9 + pdf.x + rng.normal(size=500)
    pdf["gappy"] = np.where(pdf.x > 0, rng.normal(size=500), INF)
    pdf["flat_where_gappy_is"] = np.minimum(pdf.x, 0)
    with unless_set(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "17"}):
        actual = {
            (a, b): (n, r)
            for a, b, n, r in to_tuples(
                correlations(spark.createDataFrame(pdf), list(pdf))
            )
        }

    expected = pdf.assign(far=pdf.far - 1e9).corr()
    assert actual["gappy", "x"][0] == (pdf.x > 0).sum()
    for a, b in itertools.product(pdf, pdf):
        assert actual[a, b][1] == (
            None
            if math.isnan(expected[a][b])
            else pytest.approx(expected[a][b], abs=1e-7)
        )


def test_columns_are_classified_by_data_type(spark):
    df = create_small_df(
        spark, [], "n int, x double, text string, flag boolean, day date"
    )
    assert classify_columns(df) == (["n", "x"], ["text", "flag"])


def test_join_next_event_matches_brute_force(spark, as_if_large):
    rng = random.Random(0)
    keys = [None, *[1] * 30, *range(30)]
    timestamps = [None, *(at(quarter / 4) for quarter in range(-8, 30))]
    rows = [
        {"key": rng.choice(keys), "asked": rng.choice(timestamps), "row_no": n}
        for n in range(300)
    ]
    events = [
        {"key": rng.choice(keys), "happened": rng.choice(timestamps), "event_no": n}
        for n in range(120)
    ]

    expected = []
    for row in (row for row in rows if None not in row.values()):
        key_events = [
            event
            for event in events
            if event["key"] == row["key"] and event["happened"]
        ]
        if later_events := [
            (event["happened"], event["event_no"])
            for event in key_events
            if event["happened"] > row["asked"]
        ]:
            expected.append((row["row_no"], min(later_events)[1]))
    left_df = create_small_df(spark, rows, "key int, asked timestamp, row_no int")
    events_df = create_small_df(
        spark, events, "key int, happened timestamp, event_no int"
    )
    joined_df = join_next_event(left_df, events_df, "key", "asked", "happened")
    assert_same_rows(to_tuples(joined_df.select("row_no", "event_no")), expected)


@pytest.mark.parametrize(
    "sizes", [(0, 0), (1, 0), (1, 1), (3, 4), (9, 8), (827, 173), (2_003, 2)]
)
def test_split_sizes_are_exact_and_folds_are_balanced(spark, sizes):
    n = sum(sizes)
    split = split_and_fold(
        spark.range(n).selectExpr("id", f"int(id >= {sizes[0]}) AS label"),
        "id",
        "label",
    )
    counts = Counter((label, fold) for _, label, _, fold in to_tuples(split.rows))

    assert (split.n_test, counts.total()) == (math.ceil(n / 5), n)
    assert split.train_sizes == Counter(
        label for label, fold in counts.elements() if fold is not None
    )
    assert counts[0, None] + counts[1, None] == split.n_test
    assert abs(counts[1, None] * n - sizes[1] * split.n_test) < max(n, 1)
    for labels in ([0], [1], [0, 1]):
        assert (
            np.ptp([sum(counts[label, fold] for label in labels) for fold in range(5)])
            <= 1
        )


def test_split_depends_on_seed_not_partitioning_or_id_order(spark, monkeypatch):
    ids_df = spark.range(4_000)
    assignments = sorted(to_tuples(split_and_fold(ids_df, "id").rows))
    monkeypatch.setattr("cohortlens.operators.splits.BUCKETS_PER_TASK", 1)
    assert (
        sorted(to_tuples(split_and_fold(ids_df.repartition(13), "id").rows))
        == assignments
    )
    assert sorted(to_tuples(split_and_fold(ids_df, "id", seed=7).rows)) != assignments
    for fold in (None, *range(5)):
        is_low_id = [key < 2_000 for key, _, fold_no in assignments if fold_no == fold]
        assert abs(np.mean(is_low_id) - 0.5) < 2.5 / math.sqrt(len(is_low_id))


def test_holdout_quotas_use_largest_remainder_method():
    assert holdout_quotas({0: 4_135, 1: 865}, Fraction(1, 5)) == {0: 827, 1: 173}
    assert holdout_quotas({0: 3, 1: 3, 2: 5}, Fraction(1, 5)) == {0: 1, 1: 1, 2: 1}


def test_lookup_join_salts_hot_key_when_too_large_to_broadcast(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr("cohortlens.operators.skew.BROADCAST_BYTES", 0)
    df = spark.range(9000).selectExpr(
        "id", "CASE WHEN id % 3 > 0 THEN 0 WHEN id % 2 = 0 THEN id % 500 END AS key"
    )
    lookup_df = spark.range(400).selectExpr("id AS key", "-id AS value")
    joined_pdf = (
        lookup_join(df, lookup_df, "key", "id", "left")
        .withColumn("task", F.spark_partition_id())
        .toPandas()
    )
    assert sorted(joined_pdf.id) == list(range(9000)) and joined_pdf.value.equals(
        -joined_pdf.key.where(joined_pdf.key < 400)
    )
    assert joined_pdf.task.value_counts().max() < 9000 / 3


@pytest.mark.parametrize("n_rows", [10_000, 40_000])
def test_partition_size_stays_bounded_as_non_skewed_rows_increase(
    spark, monkeypatch, n_rows
):
    monkeypatch.setattr("cohortlens.operators.skew.ROWS_PER_TASK", 1_000)
    monkeypatch.setattr("cohortlens.operators.skew.MIN_HOT_ROWS", 100)
    partitioned_df = transform_by_group_size(
        spark.range(n_rows).selectExpr("IF(id < 600, -1, id DIV 5) AS key"),
        "key",
        ordinary=lambda df: df.withColumn("task", F.spark_partition_id()),
        hot=lambda df: df.withColumn("task", F.lit(-1)),
    )
    sizes = dict(partitioned_df.groupBy("task").count().collect())
    assert (
        sum(sizes.values()) == n_rows
        and max(sizes.values()) < 1_500
        and sizes[-1] == 600
    )
