"""Detect benchmark items in training documents using BM25 retrieval and a question/answer overlap check.

Spark builds an inverted index of the items and broadcasts it in size-bounded shards, so the corpus is scanned
once per shard and never shuffled. Each passage is a query that retrieves all items above the threshold. N-gram
overlap then verifies whether the passage actually quotes them. Search terms are word n-grams, and an item's
threshold never exceeds the lowest score that a leak of it could have, so retrieval has no false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortlens.functions.sql import named
from cohortlens.llm.corpus import DOCUMENT_KEY, CLEAN_TEXT, unpack_row, pack_and_join
from cohortlens.llm.expressions import let, ngrams, regex_literal
from cohortlens.llm.wand import BLOCK_POSTINGS, IndexSearcher
from cohortlens.llm.words import HashedWords, iter_slices, sliced_udf
from cohortlens.operators.ordering import with_running_totals
from cohortlens.operators.skew import lookup_join
from cohortlens.session import checkpoint

# Standard BM25 parameters: term frequency saturation (K1) and length normalization (B).
K1, B = 1.2, 0.75
MIN_STRIDE = 64


@dataclass(frozen=True)
class LeakCriteria:
    """Thresholds that define a benchmark leak.

    A question or answer matches if a passage contains at least ``min_overlap`` of its n-grams of size ``run_words``,
    or all of it if it is shorter than that. An item is leaked if both parts match, if a part with at least
    ``telling_words`` words matches, or if the passage contains ``quote_words`` consecutive words of the item,
    regardless of item length. Items with fewer than ``run_words`` words are indistinguishable from ordinary text
    and are never flagged.

    ``min_score`` is the total impact at which ``retrieve_candidates`` returns an item. It does not affect which
    items are flagged.
    """

    min_score: float = 0.5
    min_overlap: float = 0.5
    run_words: int = 4
    telling_words: int = 8
    # An index shard uses at most 37 bytes per word.
    shard_words: int = 2_000_000
    quote_words: int = 13

    def __post_init__(self) -> None:
        if not (
            0 < self.min_score < 1
            and 0 < self.min_overlap <= 1
            and min(self.run_words, self.shard_words) > 0
        ):
            raise ValueError(
                f"Shares must lie between 0 and 1, and sizes be positive: {self}"
            )
        if self.quote_words < self.run_words:
            raise ValueError(f"quote_words must be at least run_words: {self}")


def split_benchmark_items(benchmark: DataFrame) -> DataFrame:
    """Split each ``text`` into ``question`` and ``answer``.

    The answer follows the last question mark or "Answer:". If neither is present, the item is treated as a
    completion task and its last fifth is the answer. Null text produces two empty strings.
    """
    delimiter_end = (
        f"length(regexp_extract(text, {regex_literal(r'(?is)^.*(?:\?|\banswer:)')}, 0))"
    )
    last_fifth_start = "nullif(locate(' ', text, int(length(text) * 4 / 5) + 1), 0)"
    texts = benchmark.select("item_id", *named(text=CLEAN_TEXT))
    with_split_pos = texts.withColumn(
        "cut",
        F.expr(
            f"coalesce(nullif({delimiter_end}, 0), {last_fifth_start}, length(text))"
        ),
    )
    return with_split_pos.select(
        "item_id", *named(question="left(text, cut)", answer="substr(text, cut + 1)")
    )


def find_leaks(
    docs: DataFrame, items: DataFrame, criteria: LeakCriteria = LeakCriteria()
) -> DataFrame:
    """Add or replace a ``leaks`` column listing the items (``item_id``, ``question``, ``answer``) quoted in ``text``.

    Each leak has ``item_id`` and the ``question_overlap``, ``answer_overlap`` (null for a missing part) and ``score``
    of its best-matching passage. Leaks are sorted by id. Matching ignores case, punctuation and whitespace. Null
    texts, questions and answers are treated as empty, and items are deduplicated. All rows are preserved, including
    those with a null or duplicate ``doc_id``.

    The score is unigram BM25, normalized by the score of the full question, or of the whole item if the question
    is short.
    """
    return unpack_row(
        pack_and_join(docs, DOCUMENT_KEY, _detect_leaks(docs, items, criteria)),
        leaks="coalesce(leaks, array())",
    )


def drop_leaks(
    docs: DataFrame, items: DataFrame, criteria: LeakCriteria = LeakCriteria()
) -> DataFrame:
    """Drop the rows that ``find_leaks`` would flag, preserving all columns."""
    return (
        pack_and_join(docs, DOCUMENT_KEY, _detect_leaks(docs, items, criteria))
        .filter("leaks IS NULL")
        .select("row.*")
    )


def prepare_items(items: DataFrame, criteria: LeakCriteria) -> DataFrame:
    """Tokenize items into word hashes and assign ``item_no`` (by ascending ``length``), ``shard`` and ``stride``."""

    def tokenize_parts(parts: pa.StructArray) -> pa.Array:
        part_words = map(_terms, parts.flatten())
        lists = [
            pa.ListArray.from_arrays(
                words.offsets.astype(np.int32), words.hashes.view(np.int64)
            )
            for words in part_words
        ]
        return pa.StructArray.from_arrays(lists, parts.type.names)

    texts = F.struct(
        named(
            **{
                part: f"nvl(make_valid_utf8({part}), '')"
                for part in ("question", "answer")
            }
        )
    )
    terms = sliced_udf(
        lambda: tokenize_parts, "question array<bigint>, answer array<bigint>"
    )(texts)
    tokenized = checkpoint(
        items.select("item_id", terms.alias("terms"))
        .select("item_id", "terms.*")
        .distinct()
    )
    with_length = tokenized.select(
        "*", *named(length="size(question) + size(answer)", item="1")
    )
    sort_cols = ["length", "item_id", "question", "answer"]
    numbered = with_running_totals(
        with_length.filter(f"length >= {criteria.run_words}"),
        [],
        sort_cols,
        ["item", "length"],
    )
    index_cols = named(
        item_no="int(item_running)",
        shard=f"(length_running - length) DIV {criteria.shard_words}",
        stride=f"int({MIN_STRIDE} * pow(2, ceil(log2(greatest(length / {MIN_STRIDE}, 1)))))",
    )
    return numbered.select(*sort_cols, *index_cols)


def build_unigram_index(prepared_items: DataFrame, criteria: LeakCriteria) -> DataFrame:
    """Build unigram postings. Impacts sum to 1 over the question, or over the whole item if the question is short."""
    weighted = _compute_bm25_weights(
        prepared_items.select(
            "*", *named(term_words="1", terms="concat(question, answer)")
        )
    )
    normalizer = F.sum(
        F.expr(f"if(in_question OR n_asked < {criteria.telling_words}, weight, 0)")
    )
    return _build_postings(
        weighted.withColumn(
            "impact", F.col("weight") / normalizer.over(Window.partitionBy("item_no"))
        ),
        criteria,
    )


def build_ngram_index(prepared_items: DataFrame, criteria: LeakCriteria) -> DataFrame:
    """Build n-gram postings, with impacts scaled so that every leak of an item reaches ``min_score``.

    Ordinary text would reach such a low threshold on unigrams, so they are used only for items that can leak without
    a full n-gram match.
    """

    def hash_ngrams(word_lists: pa.ListArray) -> pa.Array:
        offsets = word_lists.offsets.to_numpy() - word_lists.offsets[0].as_py()
        hashes, ends = HashedWords(
            word_lists.flatten().to_numpy().view(np.uint64), offsets
        ).ngrams(criteria.run_words)
        return pa.ListArray.from_arrays(
            ends.searchsorted(offsets).astype(np.int32), hashes.view(np.int64)
        )

    def sum_lowest_weights(weights: str) -> str:
        return _array_sum(
            f"slice({weights}, 1, int(greatest(ceil({criteria.min_overlap}D * size({weights}) - 1e-9), 1)))"
        )

    words = F.concat("question", "answer")
    part_sizes = "array(size(question), size(answer))"
    min_leak_part_size = f"array_min(filter({part_sizes}, n -> n >= least({criteria.telling_words}, array_max({part_sizes})) AND n > 0))"
    ngram_size = F.expr(
        f"if({min_leak_part_size} >= {criteria.run_words}, {criteria.run_words}, 1)"
    )
    terms = F.when(
        ngram_size > 1, sliced_udf(lambda: hash_ngrams, "array<bigint>")(words)
    ).otherwise(words)
    weighted = checkpoint(
        _compute_bm25_weights(
            prepared_items.withColumns({"term_words": ngram_size, "terms": terms})
        )
    )
    # A term counts once per passage, so split its weight evenly across its positions in the item.
    position_weights = "transform(places, at -> struct(at AS at, weight / tf AS share))"
    item_weights = weighted.groupBy("item_no", "n_asked", "length").agg(
        *named(
            **{
                part: f"sort_array(collect_list(if(in_{part}, weight, NULL)))"
                for part in ("question", "answer")
            }
        ),
        *named(
            shares=f"transform(sort_array(flatten(collect_list({position_weights}))), place -> place.share)"
        ),
    )
    ngrams_per_quote = criteria.quote_words - criteria.run_words + 1
    quote_weights = f"transform(sequence(1, size(shares) - {ngrams_per_quote - 1}), at -> {_array_sum(f'slice(shares, at, {ngrams_per_quote})')})"
    # Lower bound on the weight of the matched terms under each leak condition.
    lower_bounds = [
        f"greatest({sum_lowest_weights('question')}, {sum_lowest_weights('answer')})",
        f"if(n_asked >= {max(criteria.telling_words, 1)}, {sum_lowest_weights('question')}, NULL)",
        f"if(length - n_asked >= {max(criteria.telling_words, 1)}, {sum_lowest_weights('answer')}, NULL)",
        f"if(length >= {criteria.quote_words}, array_min({quote_weights}), NULL)",
    ]
    scales = item_weights.select(
        "item_no",
        *named(
            scale=f"{criteria.min_score}D * (1 + 1e-9) / least({', '.join(lower_bounds)})"
        ),
    )
    return _build_postings(
        weighted.join(scales, "item_no").withColumn("impact", F.expr("weight * scale")),
        criteria,
    )


def retrieve_candidates(
    docs: DataFrame, index: DataFrame, criteria: LeakCriteria
) -> DataFrame:
    """Return every ``item_no`` whose ``score`` reaches the threshold, per document ``key`` and passage."""
    texts, index = docs.select(named(key=DOCUMENT_KEY, text=CLEAN_TEXT)), checkpoint(
        index
    )
    schema = StructType(
        [
            texts.schema["key"],
            *StructType.fromDDL("item_no int, score double, passage array<bigint>"),
        ]
    )

    def search_shard(shard: int) -> DataFrame:
        postings = index.filter(f"shard = {shard}").drop("shard").toArrow()
        postings = postings.sort_by([("term", "ascending"), ("item_no", "ascending")])
        groups = []
        for params in (
            postings.group_by(["stride", "term_words"]).aggregate([]).to_pylist()
        ):
            in_group = (pc.field("stride") == params["stride"]) & (
                pc.field("term_words") == params["term_words"]
            )
            groups.append((postings.filter(in_group).drop(list(params)), params))
        broadcast_groups = docs.sparkSession.sparkContext.broadcast(groups)

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            searchers = [
                IndexSearcher(group, threshold=criteria.min_score, **params)
                for group, params in broadcast_groups.value
            ]
            for batch in iter_slices(batches):
                words = _terms(batch["text"])
                if hits := [
                    hit for searcher in searchers for hit in searcher.search(words)
                ]:
                    row_indices, item_nos, scores, passages = zip(*hits)
                    columns = [
                        pa.array(item_nos, pa.int32()),
                        pa.array(scores),
                        pa.array(passages),
                    ]
                    yield pa.record_batch(
                        [batch["key"].take(list(row_indices)), *columns], schema.names
                    )

        return texts.mapInArrow(search_partition, schema)

    shards = [row.shard for row in index.select("shard").distinct().collect()]
    return reduce(DataFrame.union, map(search_shard, shards or [0]))


def _compute_bm25_weights(items: DataFrame) -> DataFrame:
    """Return one row per item and distinct ``term``, with its BM25 ``weight`` and question/answer membership flags."""
    n_items, mean_length = items.selectExpr("count(*)", "nvl(avg(length), 1)").first()
    part_flags = named(
        in_question="bool_or(at + term_words <= n_asked)",
        in_answer="bool_or(at >= n_asked)",
    )
    term_freqs = checkpoint(
        items.selectExpr(
            "*", "size(question) AS n_asked", "posexplode(terms) AS (at, term)"
        )
        .groupBy(
            "shard", "stride", "term_words", "item_no", "length", "n_asked", "term"
        )
        .agg(*named(tf="count(*)", places="collect_list(at)"), *part_flags)
    )
    idf = f"ln(1 + ({n_items} - df + 0.5D) / (df + 0.5D))"
    weight = f"{idf} * tf * {K1 + 1}D / (tf + {K1}D * (1 - {B}D + {B}D * length / {mean_length}D))"
    doc_freqs = term_freqs.groupBy("term").agg(*named(df="count(*)"))
    return lookup_join(term_freqs, doc_freqs, "term", "item_no").withColumn(
        "weight", F.expr(weight)
    )


def _build_postings(impacts: DataFrame, criteria: LeakCriteria) -> DataFrame:
    """Build one posting per ``term`` and ``item_no``, with its ``impact``.

    ``block_max`` is the highest impact in the posting's block. ``is_common`` flags an item's terms in descending
    document frequency while their cumulative impact is at most half the threshold. ``common_total`` is the sum of
    the flagged impacts.
    """
    item_window = Window.partitionBy("item_no")
    posting_keys = ["shard", "stride", "term_words", "term"]
    doc_freq_window = item_window.orderBy(F.desc("df"), "term")
    return (
        impacts.withColumn(
            "is_common", F.sum("impact").over(doc_freq_window) <= criteria.min_score / 2
        )
        .withColumn(
            "common_total", F.sum(F.expr("if(is_common, impact, 0)")).over(item_window)
        )
        .withColumn(
            "place",
            F.row_number().over(Window.partitionBy(*posting_keys).orderBy("item_no"))
            - 1,
        )
        .withColumn("block", F.expr(f"place DIV {BLOCK_POSTINGS}"))
        .withColumn(
            "block_max",
            F.max("impact").over(Window.partitionBy(*posting_keys, "block")),
        )
        .select(
            *posting_keys, "item_no", "impact", "block_max", "is_common", "common_total"
        )
    )


def _array_sum(array_expr: str) -> str:
    return f"aggregate({array_expr}, 0D, (total, number) -> total + number)"


def _detect_leaks(
    docs: DataFrame, items: DataFrame, criteria: LeakCriteria
) -> DataFrame:
    prepared_items = checkpoint(prepare_items(items, criteria))
    candidates = checkpoint(
        retrieve_candidates(
            docs, build_ngram_index(prepared_items, criteria), criteria
        ).drop("score")
    )
    impact_map = named(
        impacts="map_from_entries(sort_array(collect_list(struct(term, impact))))"
    )
    impacts = (
        build_unigram_index(prepared_items, criteria)
        .groupBy("item_no")
        .agg(*impact_map)
    )
    item_lookup = checkpoint(
        prepared_items.select("item_no", "item_id", "question", "answer").join(
            impacts, "item_no"
        )
    )
    candidate_pairs = lookup_join(candidates, item_lookup, "item_no", "key")

    def build_overlap_expr(part: str) -> str:
        n = f"least({criteria.run_words}, size({part}))"
        part_ngrams = f"array_distinct({ngrams(part, n)})"
        return f"if(size({part}) = 0, NULL, size(array_intersect({part_ngrams}, {ngrams('passage', n)})) / size({part_ngrams}))"

    long_part_matches = f"({{0}}_overlap >= {criteria.min_overlap} AND size({{0}}) >= {criteria.telling_words})".format
    both_parts_match = (
        f"least(question_overlap, answer_overlap) >= {criteria.min_overlap}"
    )
    quote_ngrams = let(
        "words", "concat(question, answer)", ngrams("words", criteria.quote_words)
    )
    is_quoted = (
        f"arrays_overlap({quote_ngrams}, {ngrams('passage', criteria.quote_words)})"
    )
    passage_terms = (
        "map_from_entries(transform(array_distinct(passage), word -> struct(word, 1)))"
    )
    score = _array_sum(
        f"map_values(map_zip_with(impacts, {passage_terms}, (word, impact, one) -> coalesce(impact * one, 0D)))"
    )
    leak_struct = (
        "struct(item_id, best.question_overlap, best.answer_overlap, best.score)"
    )
    return checkpoint(
        candidate_pairs.select(
            "*",
            *named(
                question_overlap=build_overlap_expr("question"),
                answer_overlap=build_overlap_expr("answer"),
            ),
        )
        .filter(
            f"{both_parts_match} OR {long_part_matches('question')} OR {long_part_matches('answer')} OR {is_quoted}"
        )
        .groupBy("key", "item_id")
        .agg(
            *named(
                best=f"max(struct(question_overlap, answer_overlap, {score} AS score))"
            )
        )
        .groupBy("key")
        .agg(*named(leaks=f"sort_array(collect_list({leak_struct}))"))
    )


def _terms(texts: pa.Array) -> HashedWords:
    """Tokenize into case-folded alphanumeric words. In scripts written without spaces, each character is a word."""
    normalized = pc.utf8_lower(pc.utf8_normalize(texts, "NFKC"))
    normalized = pc.replace_substring(
        pc.replace_substring(normalized, "ß", "ss"), "ς", "σ"
    )
    segmented = pc.replace_substring_regex(
        normalized,
        r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}])|[^\pL\pM\pN ]+",
        r" \1 ",
    )
    return HashedWords.of(segmented)
