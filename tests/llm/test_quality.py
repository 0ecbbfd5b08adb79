"""Tests for quality counts, sketches and filtering against reference counts, exact quantiles and labels."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from cohortlens.llm.quality import (
    filter_by_quality,
    fit_fences,
    evaluate_quality,
    compute_quality_counts,
    sketch_signals,
)
from cohortlens.llm.queries import quality_verdicts
from cohortlens.llm.sketches import RELATIVE_ERROR, estimate_quantiles, sketch
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    has_own_columns,
    generate_text,
    read_sorted_table,
    with_clashing_columns,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counts_of(text: str | None) -> dict:
    words = WORD.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 10
        or 100 * len(repeated_positions) > 20 * len(words),
    }


def tabled(text: str) -> str:
    return text.replace(" ", "| ")


def test_counts_match_reference_on_edge_case_rows(spark):
    boundary_text = f"a b c d e {generate_text(3, 40)} a b c d e"
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a a a a",
        "x\n\n \nx\nx \n \nx\r\nx",
        boundary_text,
        boundary_text + " f",
    ]
    texts.append(generate_text(1, 400_000))
    docs_df = with_clashing_columns(
        documents(spark, [*texts, texts[-2]], [None, *range(len(texts) - 2), 99, 99])
    )
    rows = collect_sorted_by_id(evaluate_quality(docs_df))
    assert sorted([row[name] for name in counts_of("")] for row in rows) == sorted(
        list(counts_of(text).values()) for text in [*texts, texts[-2]]
    )
    assert all(row["kept"] != row["base_failed"] for row in rows)


def test_merged_sketches_match_single_sketch_and_approximate_exact_quantiles(spark):
    rng = random.Random(0)
    values = [0.0] * 100 + [rng.lognormvariate(0, 3) for _ in range(1900)]
    values_df = spark.createDataFrame(
        [(i % 7, value) for i, value in enumerate([*values, None])],
        "part int, value double",
    )
    probabilities = {"low": 0.25, "middle": 0.5, "high": 0.99}
    single, merged = (
        estimate_quantiles(sketch(values_df, keys), [], **probabilities).first()
        for keys in ([], ["part"])
    )
    assert single == merged and single.n == 2000
    exact = np.quantile(values, list(probabilities.values()), method="inverted_cdf")
    assert list(single[1:]) == pytest.approx(exact.tolist(), rel=RELATIVE_ERROR * 1.001)


def test_fits_outlier_fences_per_language_and_source(spark):
    def make_group(
        start_id: int, texts: list[str], lang: str | None, source: str | None
    ):
        return documents(
            spark,
            texts,
            range(start_id, start_id + len(texts)),
            lang=lang,
            source=source,
        )

    plain_texts = [generate_text(seed, 120) for seed in range(130)]
    long_word_texts = [
        re.sub(r"\w+", r"\g<0>ungen", text) for text in plain_texts[:110]
    ]
    docs_df = (
        make_group(
            0,
            [
                tabled(plain_texts[0]),
                long_word_texts[0],
                plain_texts[0].upper(),
                *plain_texts,
                *plain_texts,
            ],
            "en",
            "news",
        )
        .union(make_group(1000, list(map(tabled, plain_texts[:110])), "en", "tables"))
        .union(make_group(2000, [plain_texts[0], *long_word_texts], "de", None))
        .union(make_group(3000, [plain_texts[0], long_word_texts[0]], "de", "rare"))
        .union(make_group(4000, [tabled(plain_texts[0]), plain_texts[0]], None, None))
    )
    rows_by_id = {
        row["doc_id"]: row for row in collect_sorted_by_id(evaluate_quality(docs_df))
    }
    assert {
        doc_id: row["outliers"] for doc_id, row in rows_by_id.items() if not row["kept"]
    } == {
        0: "symbols_per_word",
        1: "word_length",
        2: "capital_share",
        2000: "word_length",
        3000: "word_length",
        4000: "symbols_per_word",
    }
    assert [rows_by_id[doc_id]["basis"] for doc_id in (2000, 3000, 4000)] == [
        "source",
        "language",
        "corpus",
    ]

    filtered_rows = collect_sorted_by_id(
        filter_by_quality(with_clashing_columns(docs_df))
    )
    assert [row["doc_id"] for row in filtered_rows] == [
        doc_id for doc_id, row in rows_by_id.items() if row["kept"]
    ]
    assert all(map(has_own_columns, filtered_rows))


def test_applies_only_base_rule_when_fences_are_empty(spark):
    empty_fences = fit_fences(
        sketch_signals(compute_quality_counts(documents(spark, [])))
    )
    assert evaluate_quality(documents(spark, []), empty_fences).collect() == []
    filtered_df = filter_by_quality(
        documents(spark, ["too short", tabled(generate_text(0, 50)), None]),
        empty_fences,
    )
    assert [row["doc_id"] for row in collect_sorted_by_id(filtered_df)] == [1]


def test_quality_verdicts_agree_with_labels_on_sample_data(spark, medium_dir):
    rows = collect_sorted_by_id(quality_verdicts(spark, medium_dir))
    texts = read_sorted_table(medium_dir, "documents")["text"].to_pylist()
    assert [{name: row[name] for name in counts_of("")} for row in rows] == list(
        map(counts_of, texts)
    )
    labels = {
        label["doc_id"]: label["quality"]
        for label in read_sorted_table(medium_dir, "labels").to_pylist()
    }
    labeled_rows = [
        row for row in rows if row["doc_id"] in labels and not row["base_failed"]
    ]
    labels_and_predictions = [
        (labels[row["doc_id"]], row["kept"]) for row in labeled_rows
    ]
    assert (
        np.mean([is_kept for quality, is_kept in labels_and_predictions if quality])
        > 0.995
    )
    assert (
        np.mean([is_kept for quality, is_kept in labels_and_predictions if not quality])
        < 0.1
    )
