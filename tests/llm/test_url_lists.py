"""Tests for time-versioned URL lists, using fixed cases and a brute-force reference. All sites are synthetic."""

from __future__ import annotations

import random

from cohortlens.llm.url_lists import classify_captures, build_validity_intervals
from tests.llm.corpora import (
    collect_sorted_by_id,
    has_own_columns,
    with_clashing_columns,
)


def make_url_list(spark, rows):
    entries_df = spark.createDataFrame(
        rows, "list_name string, pattern string, action string, since int, until int"
    )
    return entries_df.selectExpr(
        "*",
        "timestamp_seconds(since) AS effective_at",
        "timestamp_seconds(until) AS expires_at",
    )


def collect_verdicts(spark, captures, entries) -> list[dict]:
    raw_df = spark.createDataFrame(
        [(i, *row) for i, row in enumerate(captures)], "page_id int, url string, t int"
    )
    captures_df = with_clashing_columns(
        raw_df.selectExpr("*", "timestamp_seconds(t) AS fetched_at", "0 AS blocked")
    )
    verdicts = collect_sorted_by_id(
        classify_captures(captures_df, make_url_list(spark, entries)), "page_id"
    )
    assert all(map(has_own_columns, verdicts))
    return verdicts


def test_entries_become_disjoint_intervals(spark):
    history = [
        ("block", 10, None),
        ("block", 10, None),
        ("remove", 20, None),
        ("block", 30, 35),
        ("allow", 40, 90),
    ]
    history += [
        ("block", 50, 70),
        ("allow", 50, 80),
        ("block", 95, None),
        ("remove", 95, None),
        ("ban", 99, None),
    ]
    rows = [("spam", "HTTP://A.example./", *entry) for entry in history] + [
        ("spam", None, "block", 0, None)
    ]
    intervals = build_validity_intervals(make_url_list(spark, rows))
    assert sorted(
        intervals.selectExpr(
            "valid_from / 1e6", "valid_to / 1e6", "action", "pattern"
        ).collect()
    ) == [
        (10, 20, "block", "a.example"),
        (30, 35, "block", "a.example"),
        (40, 50, "allow", "a.example"),
        (50, 70, "block", "a.example"),
    ]


def test_patterns_match_by_url_and_fetch_time(spark):
    entries = [
        ("spam", "bad.example", "block", 10, None),
        ("spam", "bad.example", "remove", 20, None),
        ("appeals", "bad.example/docs", "allow", 12, 15),
        (None, "*.old.example", "block", None, 5),
        ("takedowns", "ok.example/p?id=1", "block", 0, None),
        ("appeals", "tie.example", "allow", 0, None),
        ("ads", "tie.example", "block", 0, None),
    ]
    cases = [
        ("http://bad.example", 9, False),
        ("http://bad.example", 10, True),
        ("http://bad.example", 10, True),
        ("http://bad.example", 20, False),
        (" HTTPS://me:pw@WWW.Bad.Example.:8080/x?y#z", 19, True),
        ("http://notbad.example/bad.example", 15, False),
        ("http://bad.example@ok.example/", 15, False),
        ("http://bad.example//docs/a", 12, False),
        ("http://bad.example/docs/a", 15, True),
        ("http://bad.example/docsets", 12, True),
        ("m.old.example/x", -(10**9), True),
        ("http://ok.example/p?id=1#top", 1, True),
        ("http://ok.example/p?id=12", 1, False),
        ("http://tie.example", 1, True),
        ("http://" + "a." * 20_000 + "bad.example" + "/b" * 100_000, 10, True),
        ("http://[::1]/", 10, False),
        ("", 10, False),
        (None, 10, False),
        ("http://bad.example", None, False),
    ]
    rows = collect_verdicts(spark, [case[:2] for case in cases], entries)
    assert [row["blocked"] for row in rows] == [case[2] for case in cases]
    assert [rows[7][name] for name in ("list_name", "pattern", "n_active")] == [
        "appeals",
        "bad.example/docs",
        2,
    ]
    assert rows[7]["listed_since"].timestamp() == 12


def test_skewed_host_with_long_history_matches_brute_force(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr("cohortlens.operators.skew.BROADCAST_BYTES", 0)
    rng = random.Random(0)
    hosts = ["hot.example"] * 10 + [f"site{n}.example" for n in range(10)]
    entries = [
        (
            rng.choice("ab"),
            rng.choice(hosts),
            rng.choice(["block", "remove"]),
            t,
            rng.choice([None, t + 7]),
        )
        for t in rng.sample(range(1000), 300)
    ]
    captures = [(rng.choice(hosts), rng.randrange(1000)) for _ in range(1500)]

    def is_listed(name: str, host: str, t: int) -> bool:
        latest = max(
            (e for e in entries if e[:2] == (name, host) and e[3] <= t),
            key=lambda e: e[3],
            default=None,
        )
        return (
            bool(latest)
            and latest[2] == "block"
            and (latest[4] is None or t < latest[4])
        )

    rows = collect_verdicts(
        spark, [(f"https://www.{host}/{t}", t) for host, t in captures], entries
    )
    assert [row["n_active"] for row in rows] == [
        sum(is_listed(name, *capture) for name in "ab") for capture in captures
    ]


def test_empty_tables(spark):
    assert collect_verdicts(spark, [], [("spam", "a.example", "block", 0, None)]) == []
    assert [
        row["blocked"] for row in collect_verdicts(spark, [("http://a.example", 1)], [])
    ] == [False]
