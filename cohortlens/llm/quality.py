"""Document quality filtering with adaptive thresholds per language and source.

Quantile sketches of each signal provide outlier thresholds (fences) per language and source, which are joined
back to the documents. Fences are set at a multiple of the spread from the median rather than at a fixed percentile,
so a clean source loses no documents and a noisy source loses all of its low-quality ones.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.sql import case, literal, named, struct
from cohortlens.llm.corpus import CLEAN_TEXT, pack_and_join
from cohortlens.llm.sketches import estimate_quantiles, sketch
from cohortlens.llm.words import HashedWords, combine_hashes, sliced_udf
from cohortlens.operators.skew import lookup_join
from cohortlens.session import checkpoint

WINDOW_WORDS = 5
SYMBOLS = b"#*$%&|<>"
# Too short or too repetitive for any corpus.
FAILS_BASE_RULE = "n_words < 10 OR 100 * n_repeat_words > 20 * n_words"

# Signal name -> (SQL formula, minimum spread). Most clean documents have no symbols or repeated lines,
# so without a minimum the spread would be 0 and a single occurrence would reject a document.
SIGNALS = {
    "word_length": ("word_chars / n_words", 0.25),
    "symbols_per_word": ("n_symbols / n_words", 0.02),
    "repeated_line_share": ("n_dup_lines / n_lines", 0.08),
    "capital_share": ("n_capitals / word_chars", 0.04),
}
TWO_SIDED_SIGNALS = ("word_length",)

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
)
_GROUP_KEY = "named_struct('lang', string(lang), 'source', string(source))"
_WHITE_SPACE = b" \t\n\x0b\x0c\r"
_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))


def compute_quality_counts(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``source`` and the ``COUNT_COLUMNS`` for each full ``text`` (all 0 if null).

    Words are split on ASCII whitespace and lines on line feeds; blank lines are ignored. ``n_dup_lines`` counts
    duplicates of an earlier line. ``n_repeat_words`` counts words covered by a 5-gram that occurs more than once.
    """
    counts_df = docs.select(
        "doc_id",
        "lang",
        "source",
        _quality_counts_column(F.expr(CLEAN_TEXT)).alias("counts"),
    )
    return counts_df.select("doc_id", "lang", "source", "counts.*")


def sketch_signals(counts_df: DataFrame) -> DataFrame:
    """Build a quantile sketch per ``lang``, ``source`` and ``signal`` from documents that pass the base rule.

    Sketches from multiple crawls can be stored, unioned and passed to ``fit_fences``.
    """
    signal_columns = named(
        n_words="double(n_words)",
        **{name: formula for name, (formula, _) in SIGNALS.items()},
    )
    signals = counts_df.filter(f"NOT ({FAILS_BASE_RULE})").select(
        "lang", "source", *signal_columns
    )
    return sketch(
        signals.unpivot(["lang", "source"], None, "signal", "value"),
        ["lang", "source", "signal"],
    )


def fit_fences(
    sketches: DataFrame, n_spreads: float = 5.0, min_documents: int = 100
) -> DataFrame:
    """Compute a ``fences`` map per ``lang`` and ``source``: each signal's ``median`` and maximum deviation, ``reach``.

    The spread is twice the distance from the median to the nearer quartile, making it robust to one-sided outliers.
    A source with fewer than ``min_documents`` falls back to its language's merged sketch, and a language with too few
    falls back to the corpus sketch; ``basis`` records the level used. A null language or source is a regular group.
    """
    sketches = checkpoint(sketches)
    min_spread = case(
        "signal", {name: literal(minimum) for name, (_, minimum) in SIGNALS.items()}
    )
    max_deviation = (
        f"{n_spreads} * greatest(2 * least(q3 - median, median - q1), {min_spread})"
    )
    fences_expr = f"map_from_entries(collect_list(struct(signal, {struct(median='median', reach=max_deviation)})))"

    def fit_level(basis: str, key: str, min_count: int) -> DataFrame:
        quantiles = estimate_quantiles(
            sketches.withColumn("key", F.expr(key)),
            ["key", "signal"],
            q1=0.25,
            median=0.5,
            q3=0.75,
        )
        level_expr = struct(basis=f"'{basis}'", fences=fences_expr)
        return checkpoint(
            quantiles.filter(f"n >= {min_count}")
            .groupBy("key")
            .agg(F.expr(level_expr).alias(f"by_{basis}"))
        )

    groups = sketches.select("lang", "source").distinct()
    levels = [
        ("source", _GROUP_KEY, min_documents),
        ("language", "struct(lang)", min_documents),
        ("corpus", "true", 0),
    ]
    for basis, key, min_count in levels:
        keyed = groups.withColumn("key", F.expr(key))
        groups = lookup_join(
            keyed, fit_level(basis, key, min_count), "key", "source", "left"
        )
    resolved = groups.selectExpr(
        "lang", "source", "coalesce(by_source, by_language, by_corpus) AS chosen"
    )
    return checkpoint(resolved.select("lang", "source", "chosen.*"))


def evaluate_quality(docs: DataFrame, fences: DataFrame | None = None) -> DataFrame:
    """Evaluate every row, including duplicates, against ``fences``, which are fitted on ``docs`` if omitted.

    Returns ``doc_id``, the ``COUNT_COLUMNS``, ``base_failed``, the failing signals in ``outliers``, the fences'
    ``basis`` and ``kept``. Null or blank text fails the base rule. A value exactly on a fence passes. Groups without
    fences are checked against the base rule only. Other columns are ignored. The texts are scanned once.
    """
    counts_df = checkpoint(compute_quality_counts(docs))
    joined = _join_fences(
        counts_df, fit_fences(sketch_signals(counts_df)) if fences is None else fences
    )
    return _apply_quality_rules(joined.select("row.*", "basis", "fences")).drop(
        "lang", "source", "fences"
    )


def filter_by_quality(docs: DataFrame, fences: DataFrame | None = None) -> DataFrame:
    """Return rows that pass ``evaluate_quality``, with all columns. Counts are recomputed to avoid shuffling text."""
    joined = _join_fences(
        docs,
        (
            fit_fences(sketch_signals(compute_quality_counts(docs)))
            if fences is None
            else fences
        ),
    )
    counts_df = joined.select("row", "fences", "row.text").withColumn(
        "counts", _quality_counts_column(F.expr(CLEAN_TEXT))
    )
    return (
        _apply_quality_rules(counts_df.select("row", "fences", "counts.*"))
        .filter("kept")
        .select("row.*")
    )


def _join_fences(df: DataFrame, fences: DataFrame) -> DataFrame:
    return pack_and_join(
        df, _GROUP_KEY, fences.select(*named(key=_GROUP_KEY), "basis", "fences")
    )


def _apply_quality_rules(df: DataFrame) -> DataFrame:
    """Add the ``base_failed``, ``outliers`` and ``kept`` columns.

    Averages over fewer words have higher variance, so fences are widened for documents below the median length.
    """
    scale_factor = "sqrt(greatest(fences['n_words'].median / n_words, 1))"
    checks = []
    for name, (formula, _) in SIGNALS.items():
        deviation = f"{'abs' if name in TWO_SIDED_SIGNALS else ''}({formula} - fences['{name}'].median)"
        checks.append(
            f"if({deviation} > fences['{name}'].reach * {scale_factor}, '{name}', NULL)"
        )
    outliers = f"if({FAILS_BASE_RULE}, '', concat_ws(',', {', '.join(checks)}))"
    evaluated = df.select("*", *named(base_failed=FAILS_BASE_RULE, outliers=outliers))
    return evaluated.withColumn("kept", F.expr("NOT base_failed AND outliers = ''"))


def _quality_counts_column(text: Column) -> Column:
    count_udf = sliced_udf(
        lambda: _count, ", ".join(f"{name} bigint" for name in COUNT_COLUMNS)
    )
    # Mark the UDF nondeterministic, or Spark inlines it into every pushed-down filter and evaluates it twice.
    return count_udf.asNondeterministic()(text)


def _count(texts: pa.Array) -> pa.Array:
    words = HashedWords.of(texts)
    encoded = texts.cast(pa.large_binary()).to_pylist()
    lines = [[line for line in text.split(b"\n") if line.strip()] for text in encoded]

    def count_occurrences(characters: bytes) -> np.ndarray:
        return np.array(
            [len(text) - len(text.translate(None, characters)) for text in encoded]
        )

    counts = {
        "n_words": words.counts,
        "word_chars": pc.utf8_length(texts).to_numpy()
        - count_occurrences(_WHITE_SPACE),
        "n_symbols": count_occurrences(SYMBOLS),
        "n_dup_lines": [len(doc_lines) - len(set(doc_lines)) for doc_lines in lines],
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": list(map(len, lines)),
        "n_capitals": count_occurrences(_CAPITALS),
    }
    return pa.StructArray.from_arrays(
        [pa.array(counts[name], pa.int64()) for name in COUNT_COLUMNS], COUNT_COLUMNS
    )


def _count_repeated_words(words: HashedWords) -> np.ndarray:
    (ngram_hashes, ends), doc_indices = words.ngrams(WINDOW_WORDS), words.owners()
    _, inverse, counts = np.unique(
        combine_hashes(ngram_hashes, doc_indices[ends].astype(np.uint64)),
        False,
        True,
        True,
    )
    repeated_ends = ends[counts[inverse] > 1]
    is_repeated = np.zeros(len(doc_indices), bool)
    for offset in range(WINDOW_WORDS):
        is_repeated[repeated_ends - offset] = True
    return np.bincount(doc_indices[is_repeated], minlength=len(words.counts))
