"""Tests for near-duplicate clustering against brute-force pairwise comparison."""

from __future__ import annotations

import random
from itertools import combinations

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from cohortlens import plain_sql
from cohortlens.llm.components import connected_components
from cohortlens.llm.minhash import (
    compute_bucket_keys,
    compute_shingle_sets,
    compute_signatures,
)
from cohortlens.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from cohortlens.llm.queries import near_duplicate_groups
from tests.comparing import assert_same_rows, to_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    has_own_columns,
    generate_text,
    read_sorted_table,
    with_clashing_columns,
)


def label_connected_components(n_nodes: int, edges) -> list[int]:
    labels = list(range(n_nodes))
    for a, b in edges:
        low, high = sorted((labels[a], labels[b]))
        if low != high:
            labels = [low if label == high else label for label in labels]
    return labels


def cluster_by_brute_force(texts: list, n: int) -> list[tuple[int, int]]:
    tokenized = [tuple((text or "").encode().lower().split()) for text in texts]
    shingle_sets = [
        {words[i : i + n] for i in range(max(len(words) - n + 1, bool(words)))}
        for words in tokenized
    ]
    pairs = combinations(enumerate(shingle_sets), 2)
    edges = [
        (i, j)
        for (i, a), (j, b) in pairs
        if a and 9 * len(a & b) >= 4 * (len(a) + len(b))
    ]
    return list(
        zip(map(len, shingle_sets), label_connected_components(len(texts), edges))
    )


def groups(spark, texts: list, config: SimilarityConfig) -> list[tuple[int, int]]:
    rows = collect_sorted_by_id(
        find_near_duplicates(with_clashing_columns(documents(spark, texts)), config)
    )
    assert all(row["kept"] == (row["doc_id"] == row["component_id"]) for row in rows)
    return [(row["n_shingles"], row["component_id"]) for row in rows]


def apply_random_edits(text: str, n_edits: int, rng: random.Random) -> str:
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


@pytest.mark.parametrize("size", [5, 50, 5000])
def test_minhash_signatures_estimate_jaccard_similarity(size):
    rng = np.random.default_rng(size)
    unions = rng.integers(2**64, size=(300, size), dtype=np.uint64)
    full_signatures, subset_signatures = (
        compute_signatures([np.sort(union[:n]) for union in unions], 160)
        for n in (size, size * 4 // 5)
    )
    assert (full_signatures == subset_signatures).mean() == pytest.approx(
        0.8, abs=0.015
    )
    assert all(np.isin(row, union).all() for row, union in zip(full_signatures, unions))


def test_connected_components_merges_chains_and_stars_across_tasks(spark):
    rng = random.Random(0)
    nodes = rng.sample(range(400), 400)
    edges = [
        *zip(nodes[:150], nodes[1:151]),
        *((399, node) for node in nodes[200:300]),
        (5, 5),
    ]
    edges += [tuple(rng.sample(nodes[300:], 2)) for _ in range(50)] * 2
    roots = connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint"), links_per_task=100
    ).collect()
    assert sorted(roots) == [
        (node, root)
        for node, root in enumerate(label_connected_components(400, edges))
        if node != root
    ]


@pytest.mark.parametrize("n", [2, 5])
def test_clustering_matches_brute_force(spark, n, monkeypatch):
    monkeypatch.setattr("cohortlens.operators.skew.BROADCAST_BYTES", 0)
    rng = random.Random(n)
    shared_passage = generate_text(1, 100)
    long_text = generate_text(2, 60_000)
    edit_chain = [generate_text(3, 40 * n)]
    for _ in range(25):
        edit_chain.append(apply_random_edits(edit_chain[-1], 3, rng))
    prefix_texts = [
        " ".join(f"w{i}" for i in range(size + n - 1)) for size in (31, 40, 50, 63)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "WORD",
        "É",
        "é",
        long_text,
        apply_random_edits(long_text, 50, rng),
        *edit_chain,
        *prefix_texts,
    ]
    texts += [generate_text(4, 80)] * 150 + [
        apply_random_edits(generate_text(5, 150), rng.randrange(1, 9), rng)
        for _ in range(150)
    ]
    texts += [
        f"{shared_passage} {generate_text(seed, rng.randrange(8, 60))}"
        for seed in range(100, 250)
    ]
    rng.shuffle(texts)
    assert groups(spark, texts, SimilarityConfig(n)) == cluster_by_brute_force(texts, n)


def test_finds_similar_pair_when_bucket_representative_is_dissimilar(spark):
    words = [f"w{i}" for i in range(20)]
    min_hash_word = min(
        words, key=lambda word: compute_shingle_sets(pa.array([word]), 1)[0][0]
    )
    other_words = [word for word in words if word != min_hash_word]
    texts = [
        min_hash_word,
        " ".join([min_hash_word, *other_words]),
        " ".join([min_hash_word, *other_words[2:]]),
        f"{min_hash_word} {other_words[0]}",
    ]
    assert (
        len(
            set(
                compute_bucket_keys(
                    compute_shingle_sets(pa.array(texts), 1), 1, 1
                ).ravel()
            )
        )
        == 1
    )
    assert groups(spark, texts, SimilarityConfig(1, n_bands=1, band_bins=1)) == [
        (1, 0),
        (20, 1),
        (18, 1),
        (2, 3),
    ]


def test_deduplication_keeps_one_row_per_cluster(spark):
    text = generate_text(1, 200)
    other_text = generate_text(2, 200)
    rows = [
        (7, text),
        (3, text.upper()),
        (3, text.upper()),
        (5, text + " more"),
        (None, text),
        (8, other_text),
        (9, None),
    ]
    docs_df = with_clashing_columns(
        documents(spark, [text for _, text in rows], [doc_id for doc_id, _ in rows])
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert [
        (row["doc_id"], has_own_columns(row))
        for row in collect_sorted_by_id(deduplicated_df)
    ] == [(doc_id, True) for doc_id in (None, 3, 8, 9)]


def test_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_near_duplicate_groups_match_reference_sql_on_sample_data(spark, medium_dir):
    with duckdb.connect() as connection:
        connection.register("documents", read_sorted_table(medium_dir, "documents"))
        expected = connection.sql(plain_sql.of(near_duplicate_groups)).fetchall()
    assert_same_rows(to_tuples(near_duplicate_groups(spark, medium_dir)), expected)
