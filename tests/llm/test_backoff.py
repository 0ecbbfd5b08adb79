"""Test Stupid Backoff scores against a recursive reference implementation."""

from __future__ import annotations

import math
from collections import Counter

import pytest

from cohortlens.llm.backoff import count_ngrams, score_documents
from cohortlens.llm.queries import backoff_scores
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_text,
    read_sorted_table,
    with_clashing_columns,
)


def ngrams_of(text: str | None, order: int) -> Counter:
    words = tuple((text or "").encode().split())
    return Counter(
        words[end - n : end]
        for end in range(1, len(words) + 1)
        for n in range(min(order, end) + 1)
    )


def log_score(text: str | None, get_count, order: int) -> float:
    def score(ngram: tuple) -> float:
        if len(ngram) == 1:
            return max(get_count(ngram), 1) / max(get_count(()), 1)
        return (
            get_count(ngram) / get_count(ngram[:-1])
            if get_count(ngram)
            else 0.4 * score(ngram[1:])
        )

    words = tuple((text or "").encode().split())
    return sum(
        math.log(score(words[max(0, end - order) : end]))
        for end in range(1, len(words) + 1)
    )


def leave_one_out_scores(texts: list, order: int) -> list[float]:
    doc_counts = [ngrams_of(text, order) for text in texts]
    total_counts = Counter()
    for counts in doc_counts:
        total_counts.update(counts)
    return [
        log_score(text, lambda ngram: total_counts[ngram] - counts[ngram], order)
        for text, counts in zip(texts, doc_counts)
    ]


def test_matches_hand_computed_scores(spark):
    counts = count_ngrams(documents(spark, ["a b c a b d", "b c"]))
    (row,) = collect_sorted_by_id(
        score_documents(documents(spark, ["a b c z b d"]), counts)
    )
    assert row["log_score"] == pytest.approx(
        math.log(2 / 8 * 2 / 2 * 1 / 2 * 0.16 / 8 * 0.16 * 3 / 8 * 0.4 / 3)
    )
    assert (row["n_words"], row["n_unknown"], row["n_backoffs"]) == (6, 1, 5)
    assert row["perplexity"] == pytest.approx(math.exp(-row["log_score"] / 6))


@pytest.mark.parametrize("order", [1, 3, 5])
def test_edge_cases_match_leave_one_out_scores(spark, order):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(seed, 150, 6) for seed in range(30)),
        generate_text(99, 40_000, 50),
        "same row",
        "same row",
    ]
    docs = with_clashing_columns(
        documents(spark, texts, [None, *range(len(texts) - 3), 99, 99])
    )
    rows = collect_sorted_by_id(score_documents(docs, order=order, block_bytes=15_000))
    assert [row["log_score"] for row in rows] == pytest.approx(
        leave_one_out_scores(texts, order)
    )
    assert [row["perplexity"] for row in rows[:3]] == [None] * 3


def test_count_tables_merge_by_union(spark):
    first, second, held_out = (
        [generate_text(seed, 80, 8) for seed in range(start, start + 10)]
        for start in (0, 10, 20)
    )
    counts = count_ngrams(documents(spark, first)).union(
        count_ngrams(documents(spark, second))
    )
    total_counts = sum((ngrams_of(text, 3) for text in first + second), Counter())
    scores = [
        row["log_score"]
        for row in collect_sorted_by_id(
            score_documents(documents(spark, held_out), counts)
        )
    ]
    assert scores == pytest.approx(
        [log_score(text, total_counts.__getitem__, 3) for text in held_out]
    )


def test_handles_empty_tables(spark):
    empty_docs = documents(spark, [])
    assert score_documents(empty_docs).collect() == []
    (row,) = collect_sorted_by_id(
        score_documents(documents(spark, ["a b"]), count_ngrams(empty_docs))
    )
    assert (row["n_unknown"], row["log_score"]) == (2, pytest.approx(math.log(0.4)))


def test_query_matches_reference_and_reuses_shuffle(spark, small_dir):
    result = backoff_scores(spark, small_dir)
    expected = leave_one_out_scores(
        read_sorted_table(small_dir, "documents")["text"].to_pylist(), 3
    )
    assert [row["log_score"] for row in collect_sorted_by_id(result)] == pytest.approx(
        expected
    )
    assert "ReusedExchange" in result._jdf.queryExecution().executedPlan().toString()
