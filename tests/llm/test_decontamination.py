"""Tests for candidate retrieval against brute-force scoring, and for leak detection on synthetic benchmark items."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from cohortlens.llm.decontamination import (
    LeakCriteria,
    split_benchmark_items,
    build_unigram_index,
    drop_leaks,
    find_leaks,
    prepare_items,
    retrieve_candidates,
)
from cohortlens.llm.queries import benchmark_leaks
from cohortlens.llm.wand import BLOCK_POSTINGS, PostingsCursor, block_max_wand
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    has_own_columns,
    generate_text,
    read_sorted_table,
    with_clashing_columns,
)


def items(spark, rows):
    return spark.createDataFrame(rows, "item_id bigint, question string, answer string")


@pytest.mark.parametrize("threshold", [0.3, 1.0, 2.0])
def test_wand_finds_exactly_the_items_above_the_threshold(threshold):
    rng = random.Random(0)
    cursors = []
    scores = Counter()
    for _ in range(25):
        postings = sorted(rng.sample(range(2000), rng.choice([1, 5, 16, 100, 1500])))
        impacts = [rng.random() ** 8 for _ in postings]
        block_maxima = [
            max(impacts[i : i + BLOCK_POSTINGS])
            for i in range(0, len(postings), BLOCK_POSTINGS)
        ]
        cursors.append(
            PostingsCursor(
                [*postings, math.inf], impacts, block_maxima, max(block_maxima)
            )
        )
        scores.update(dict(zip(postings, impacts)))
    expected = {item: score for item, score in scores.items() if score >= threshold}
    assert expected and dict(block_max_wand(cursors, threshold)) == pytest.approx(
        expected
    )


def test_sharded_retrieval_matches_exhaustive_bm25(spark):
    rng = random.Random(1)
    vocabulary = [f"w{n}" for n in range(600)]

    def sample_words(n: int) -> list[str]:
        return rng.choices(vocabulary, [1 / rank for rank in range(1, 601)], k=n)

    questions = [sample_words(n) for n in [*range(8, 60), 100, 200]]
    texts = [sample_words(n) for n in (1, 63, 64, 65, 128, 129, 192, 193, 500, 900)] + [
        sample_words(70) + questions[-1] + sample_words(300)
    ]
    doc_freq = Counter(term for terms in questions for term in set(terms))
    avg_length = sum(map(len, questions)) / len(questions)
    expected = []
    for item_id, question in enumerate(questions):
        length_norm, stride = 1.2 * (0.25 + 0.75 * len(question) / avg_length), max(
            64, 2 ** math.ceil(math.log2(len(question)))
        )
        idf = {
            term: math.log(
                1 + (len(questions) - doc_freq[term] + 0.5) / (doc_freq[term] + 0.5)
            )
            for term in question
        }
        weights = {
            term: idf[term] * tf * 2.2 / (tf + length_norm)
            for term, tf in Counter(question).items()
        }
        for doc_id, text in enumerate(texts):
            for start in range(0, max(1, len(text) - stride), stride):
                score = sum(
                    weights.get(term, 0)
                    for term in set(text[start : start + 2 * stride])
                )
                if score >= 0.5 * sum(weights.values()):
                    expected.append((doc_id, item_id, score / sum(weights.values())))

    rule = LeakCriteria(shard_words=800)
    items_df = prepare_items(
        items(spark, [(i, " ".join(terms), None) for i, terms in enumerate(questions)]),
        rule,
    )
    hits_df = retrieve_candidates(
        documents(spark, map(" ".join, texts)),
        build_unigram_index(items_df, rule),
        rule,
    ).join(items_df, "item_no")
    assert items_df.select("shard").distinct().count() == 3 and len(expected) > 50
    assert_same_rows(
        hits_df.select("key.doc_id", "item_id", "score").collect(), expected
    )


def test_find_leaks_applies_default_criteria(spark):
    question = "Which Straße " + generate_text(1, 30)
    answer = generate_text(2, 10)
    item_rows = [
        (1, question, answer),
        (1, question, answer),
        (2, "Who wrote it?", "Nobody did"),
        (3, "Why?", "So"),
    ]
    item_rows += [
        (4, None, None),
        (5, "東京は日本の首都ですか", "はい"),
        (None, None, generate_text(3, 20)),
    ]
    edited_question = question.replace(question.split()[15], "changed")
    cases = {
        f"{generate_text(4, 400_000)} {question}\n{answer}": [(1, 1.0, 1.0)],
        f"{generate_text(5, 50)} {question.upper().replace(' ', '!! ')} {generate_text(6, 50)}": [
            (1, 1.0, 0.0)
        ],
        f"{edited_question} {answer}": [(1, 25 / 29, 1.0)],
        " ".join(sorted(f"{question} {answer}".split())): [],
        "Who wrote it? Nobody did.": [(2, 1.0, 1.0)],
        "Who wrote it? Did nobody? Why? So.": [],
        "問題:東京は日本の首都ですか。はい。": [(5, 1.0, 1.0)],
        generate_text(3, 20): [(None, None, 1.0)],
        **{text: [] for text in EDGE_CASE_TEXTS},
    }
    rows = collect_sorted_by_id(
        find_leaks(documents(spark, cases), items(spark, item_rows))
    )
    assert [
        [tuple(leak.values())[:3] for leak in row["leaks"]] for row in rows
    ] == list(cases.values())


def test_detects_leaked_answer_without_question(spark):
    question = " ".join(f"w{n}" for n in range(48))
    answer = generate_text(2, 10)
    docs_df = documents(
        spark, [f"{generate_text(3, 90)} {answer} {generate_text(4, 90)}"]
    )
    [leak] = collect_sorted_by_id(
        find_leaks(docs_df, items(spark, [(7, question, answer)]))
    )[0]["leaks"]
    assert tuple(leak.values()) == (7, 0.0, 1.0, pytest.approx(10 / 48))


def test_any_13_gram_from_long_item_counts_as_leak(spark):
    words = generate_text(1, 300).split()
    quotes = [words[i : i + n] for n in (13, 12) for i in range(288)]
    docs_df = documents(
        spark,
        [
            f"{generate_text(2, i % 150)} {' '.join(quote)} {generate_text(3, 70)}"
            for i, quote in enumerate(quotes)
        ],
    )
    clean_df = drop_leaks(
        docs_df, items(spark, [(0, " ".join(words[:240]), " ".join(words[240:]))])
    )
    assert [row["doc_id"] for row in collect_sorted_by_id(clean_df)] == list(
        range(288, 576)
    )


@pytest.mark.parametrize(
    "rule",
    [
        LeakCriteria(shard_words=800),
        LeakCriteria(min_overlap=0.3, run_words=5, telling_words=3),
    ],
)
def test_find_leaks_matches_brute_force(spark, rule):
    rng = random.Random(2)
    vocabulary = [f"w{n}" for n in range(300)]

    def sample_words(n: int) -> list[str]:
        return rng.choices(vocabulary, [1 / rank for rank in range(1, 301)], k=n)

    def get_ngrams(words: list[str], n: int) -> set[tuple]:
        return set(zip(*(words[i:] for i in range(n))))

    def compute_overlap(part: list[str], passage: list[str]) -> float | None:
        n = min(rule.run_words, len(part))
        return (
            len(get_ngrams(part, n) & get_ngrams(passage, n)) / len(get_ngrams(part, n))
            if part
            else None
        )

    def iter_leaks(text: list[str], question: list[str], answer: list[str]):
        stride = max(64, 2 ** math.ceil(math.log2(len(question + answer))))
        for start in range(0, max(1, len(text) - stride), stride):
            passage = text[start : start + 2 * stride]
            matched_lengths = [
                len(part)
                for part in (question, answer)
                if part and compute_overlap(part, passage) >= rule.min_overlap
            ]
            quotes = get_ngrams(question + answer, rule.quote_words) & get_ngrams(
                passage, rule.quote_words
            )
            if (
                quotes
                or sum(matched_lengths) == len(question + answer)
                or max(matched_lengths, default=0) >= rule.telling_words
            ):
                yield compute_overlap(question, passage), compute_overlap(
                    answer, passage
                )

    sizes = [
        (3, 2),
        (0, 9),
        (9, 0),
        (5, 5),
        (2, 7),
        (6, 20),
        (8, 8),
        (20, 3),
        (47, 12),
        (100, 8),
        (240, 60),
    ] * 2
    qa_pairs = [
        (sample_words(question_len), sample_words(answer_len))
        for question_len, answer_len in sizes
    ] + [(["la"] * 20 + sample_words(40), [])]
    texts = []
    for question, answer in qa_pairs:
        item_words = question + answer
        altered = [
            "other" if i % 10 == 9 else word for i, word in enumerate(item_words)
        ]
        quotes = [
            item_words,
            question,
            answer,
            answer[:-2],
            altered,
            item_words[:12],
            item_words[:13],
            item_words[len(item_words) // 2 :],
        ]
        texts += [
            sample_words(rng.randrange(150)) + quote + sample_words(rng.randrange(70))
            for quote in quotes
        ]
    expected = [
        [
            (i, *max(overlaps))
            for i, item in enumerate(qa_pairs)
            if (overlaps := list(iter_leaks(text, *item)))
        ]
        for text in texts
    ]
    items_df = items(
        spark,
        [
            (i, " ".join(question), " ".join(answer))
            for i, (question, answer) in enumerate(qa_pairs)
        ],
    )
    rows = collect_sorted_by_id(
        find_leaks(documents(spark, map(" ".join, texts)), items_df, rule)
    )
    assert [
        [tuple(leak.values())[:3] for leak in row["leaks"]] for row in rows
    ] == expected


def test_drops_only_contaminated_rows_with_null_or_duplicate_ids(spark):
    item = generate_text(1, 30)
    clean = generate_text(2, 30)
    docs_df = with_clashing_columns(
        documents(
            spark, [item, clean, item, item, clean, clean], [None, None, 1, 1, 1, 1]
        )
    )
    rows = collect_sorted_by_id(drop_leaks(docs_df, items(spark, [(0, item, None)])))
    assert [(row["doc_id"], row["text"]) for row in rows] == [
        (None, clean),
        (1, clean),
        (1, clean),
    ]
    assert all(map(has_own_columns, rows))


def test_handles_empty_inputs(spark):
    assert (
        find_leaks(
            documents(spark, []), items(spark, [(0, generate_text(1, 30), None)])
        ).collect()
        == []
    )
    assert drop_leaks(documents(spark, ["some text"]), items(spark, [])).count() == 1


def test_splits_items_into_question_and_answer(spark):
    texts = [
        "Is it? Really? Yes",
        "Name one.\nANSWER: This",
        "a b c d e f g h i j",
        "word",
        None,
    ]
    split_df = split_benchmark_items(
        spark.createDataFrame(list(enumerate(texts)), "item_id int, text string")
    )
    assert [
        (row["question"].strip(), row["answer"].strip())
        for row in collect_sorted_by_id(split_df, "item_id")
    ] == [
        ("Is it? Really?", "Yes"),
        ("Name one.\nANSWER:", "This"),
        ("a b c d e f g h", "i j"),
        ("word", ""),
        ("", ""),
    ]


def test_benchmark_leaks_on_sample_data(spark, medium_dir):
    benchmark = read_sorted_table(medium_dir, "benchmark").to_pylist()
    expected = [
        ",".join(
            str(item["item_id"])
            for item in benchmark
            if " ".join(item["text"].casefold().split()) in text
        )
        for text in (
            " ".join(text.casefold().split())
            for text in read_sorted_table(medium_dir, "documents")["text"].to_pylist()
        )
    ]
    rows = collect_sorted_by_id(benchmark_leaks(spark, medium_dir))
    assert [(row["item_ids"], row["contaminated"]) for row in rows] == [
        (ids, bool(ids)) for ids in expected
    ]
