"""License detection in pure Spark SQL, using the Dice coefficient of word bigrams.

A license can be a whole file or one line of a long page, so each text is compared in full and by paragraph, line,
sentence and passage (a run of bigrams that occur in the templates). Sets of sizes a and b can only reach a
coefficient t if t / (2 - t) <= a / b <= (2 - t) / t, so each segment is only compared with templates of similar size.
Concatenated licenses have no such boundaries, so full texts are also matched with template-length sliding windows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction
from itertools import pairwise

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions.sql import literal, named, is_in
from cohortlens.llm.corpus import DOCUMENT_KEY, CLEAN_TEXT, unpack_row, pack_and_join
from cohortlens.llm.expressions import let, ngrams, regex_literal
from cohortlens.llm.license_templates import LicenseTemplate, load_builtin_templates
from cohortlens.session import checkpoint

# Templates are broadcast, so their total size is capped. The entire SPDX license list fits within this limit.
MAX_TEMPLATE_CHARS = 8 * 2**20
# Maximum number of consecutive unknown bigrams within a passage, e.g. a copyright holder's name.
MAX_PASSAGE_GAP = 6
# A single-line, single-sentence template with at most this many words is a statement; any other is a full text.
MAX_STATEMENT_WORDS = 32

_PARAGRAPH_BREAK = r"\n[^\p{L}\p{N}\n]*\n"
_LINE_BREAK = r"\n"
_SENTENCE_BREAK = r"[.!?]\s"


def find_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] | None = None,
    min_dice: Fraction = Fraction(85, 100),
) -> DataFrame:
    """Add or replace the ``licenses`` column, listing each ``license_id`` found in ``text`` with its best ``dice``.

    Matching ignores case, punctuation, comment markers, the spelling "licence" and a trailing ".0" in versions.
    Each segment is assigned only to its most similar template, provided it reaches ``min_dice``; ties go to the
    smallest id. Licenses are sorted by shared bigram count descending, then by id. Null or empty text yields an
    empty array. All rows are preserved, including those with a null or duplicate ``doc_id``. Among windows that
    mostly overlap, only the most similar one is used.
    """
    min_dice = Fraction(min_dice).limit_denominator(10**6)
    if not 0 < min_dice <= 1:
        raise ValueError("min_dice must be above 0 and at most 1")
    size_ratio = min_dice / (2 - min_dice)
    templates_df = _prepare_templates(
        docs.sparkSession, load_builtin_templates() if templates is None else templates
    )
    template_rows = templates_df.collect()
    segments = _extract_candidate_segments(docs, template_rows, size_ratio)
    if full_texts := [template for template in template_rows if template.is_full_text]:
        candidates = _filter_by_bigram_overlap(docs, full_texts, size_ratio)
        segments = segments.union(
            _select_best_windows(
                candidates, templates_df.filter("is_full_text"), min_dice
            )
        )

    # Compatible sizes fall in the same or an adjacent size class, so the size bounds can be applied with an equi-join.
    size_class = f"floor(log({float(1 / size_ratio) + 0.01}D, size({{}})))".format
    adjacent_classes = (
        f"explode(sequence({size_class('template')} - 1, {size_class('template')} + 1))"
    )
    templates_by_size = templates_df.select(
        "license_id", "template", *named(size_class=adjacent_classes)
    )
    min_size = "least(size(bigrams), size(template))"
    max_size = "greatest(size(bigrams), size(template))"
    matches = (
        segments.withColumn("size_class", F.expr(size_class("bigrams")))
        .join(F.broadcast(templates_by_size), "size_class")
        .filter(
            f"{min_size} * {size_ratio.denominator}L >= {max_size} * {size_ratio.numerator}L"
        )
        .select(
            "*",
            *named(
                n_shared="size(array_intersect(bigrams, template))",
                n_both=f"{min_size} + {max_size}",
            ),
        )
        .filter(
            f"2 * n_shared * {min_dice.denominator}L >= n_both * {min_dice.numerator}L"
        )
    )
    ranked = "sort_array(collect_list(struct(-n_shared, license_id, dice)))"
    doc_licenses = (
        matches.groupBy("key", "segment_no")
        .agg(
            *named(
                best="min(struct(-2 * n_shared / n_both AS negated_dice, license_id, n_shared))"
            )
        )
        .groupBy("key", "best.license_id")
        .agg(*named(dice="-min(best.negated_dice)", n_shared="max(best.n_shared)"))
        .groupBy("key")
        .agg(
            *named(
                licenses=f"transform({ranked}, found -> struct(found.license_id, found.dice))"
            )
        )
    )
    return unpack_row(
        pack_and_join(docs, DOCUMENT_KEY, checkpoint(doc_licenses)),
        licenses="coalesce(licenses, array())",
    )


def _words(text_expr: str) -> str:
    normalized = (
        f"replace(replace(lower({text_expr}), 'licenc', 'licens'), 'https:', 'http:')"
    )
    return f"array_remove(split({normalized}, {regex_literal(r'[^\p{L}\p{N}](?:(?<=\d\.)0(?!\d))?')}), '')"


def _prepare_templates(
    spark: SparkSession, templates: Sequence[LicenseTemplate]
) -> DataFrame:
    """Return each template's ``words`` and distinct bigrams (``template``), normalized the same way as documents."""
    if not 0 < sum(len(text) for _, text in templates) <= MAX_TEMPLATE_CHARS:
        raise ValueError(
            f"The templates must have between 1 and {MAX_TEMPLATE_CHARS} characters together"
        )
    rows = ", ".join(
        f"({literal(license_id)}, {literal(text)})" for license_id, text in templates
    )
    tokenized = (
        spark.sql(f"VALUES {rows}")
        .toDF("license_id", "text")
        .select("*", *named(words=_words("text")))
    )
    is_full_text = f"size(words) > {MAX_STATEMENT_WORDS} OR text RLIKE {regex_literal(f'{_LINE_BREAK}|{_SENTENCE_BREAK}')}"
    derived_cols = named(
        template=f"array_distinct({ngrams('words', 2)})", is_full_text=is_full_text
    )
    return tokenized.select("license_id", "words", *derived_cols).filter(
        "size(words) > 1"
    )


def _extract_candidate_segments(
    docs: DataFrame, templates: Sequence[Row], size_ratio: Fraction
) -> DataFrame:
    """Return the distinct ``bigrams`` of each segment that contains a cue word. Other segments cannot match."""
    cues = sorted(
        {
            cue
            for template in templates
            for cue in _select_cue_words(template.words, size_ratio)
        }
    )
    bigrams = sorted({bigram for template in templates for bigram in template.template})
    has_cue = f"exists({{}}, word -> {is_in('word', cues or [''])})".format
    separators = (_PARAGRAPH_BREAK, _LINE_BREAK, _SENTENCE_BREAK)
    parts = f"array_distinct(concat(array(text), {', '.join(f'split(text, {regex_literal(sep)})' for sep in separators)}))"
    passages = let("words", _words("text"), _passages_expr(bigrams))
    segments = f"concat(transform({parts}, part -> {_words('part')}), {passages})"
    return (
        docs.select(named(key=DOCUMENT_KEY, text=CLEAN_TEXT))
        .filter(has_cue(_words("text")))
        .selectExpr("key", f"posexplode({segments}) AS (segment_no, words)")
        .filter(f"size(words) > 1 AND {has_cue('words')}")
        .select(
            "key", "segment_no", *named(bigrams=f"array_distinct({ngrams('words', 2)})")
        )
    )


def _filter_by_bigram_overlap(
    docs: DataFrame, templates: Sequence[Row], size_ratio: Fraction
) -> DataFrame:
    """Return the ordered ``bigrams`` of each text that overlaps the templates enough to contain a match."""
    cues = sorted(
        {
            cue
            for template in templates
            for cue in _select_cue_words(template.words, size_ratio)
        }
    )
    is_known = is_in(
        "bigram",
        sorted({bigram for template in templates for bigram in template.template}),
    )
    min_overlap = math.ceil(
        size_ratio * min(len(template.template) for template in templates)
    )
    bigrams = let(
        "words",
        _words("text"),
        f"if(exists(words, w -> {is_in('w', cues)}), {ngrams('words', 2)}, NULL)",
    )
    has_min_overlap = (
        f"size(array_distinct(filter(own, bigram -> {is_known}))) >= {min_overlap}"
    )
    texts = docs.select(named(key=DOCUMENT_KEY, text=CLEAN_TEXT))
    return texts.selectExpr(
        "key", f"explode(filter(array({bigrams}), own -> {has_min_overlap})) AS bigrams"
    )


def _select_best_windows(
    texts: DataFrame, templates: DataFrame, min_dice: Fraction
) -> DataFrame:
    """Return matching template-length windows of ``bigrams`` as extra segments with a negative ``segment_no``.

    Windows are selected greedily by descending similarity, skipping any that mostly overlap earlier selections.
    Otherwise, a window that is shifted or spans two licenses could be misidentified as a related license.
    """
    ratio = min_dice / (2 - min_dice)
    min_overlap = f"int((size(template) * {ratio.numerator}L + {ratio.denominator - 1}) DIV {ratio.denominator})"
    agg_cols = named(
        templates=f"collect_list(struct(template, size(words) - 1 AS length, {min_overlap} AS n_needed))"
    )
    candidates = "filter(templates, t -> size(array_intersect(bigrams, t.template)) >= t.n_needed)"
    ranked = f"sort_array(flatten(transform({candidates}, t -> {_matching_windows_expr(min_dice)})))"
    n_covered = "aggregate(taken, 0, (n, v) -> n + greatest(least(v.stop, w.stop) - greatest(v.start, w.start), 0))"
    merge_fn = f"(taken, w) -> if(2 * {n_covered} > w.stop - w.start, taken, concat(taken, array(w)))"
    selected = let(
        "ranked", ranked, f"aggregate(ranked, slice(ranked, 1, 0), {merge_fn})"
    )
    windows = f"transform({selected}, w -> array_distinct(slice(bigrams, w.start + 1, w.stop - w.start)))"
    return (
        texts.crossJoin(F.broadcast(templates.agg(*agg_cols)))
        .selectExpr("key", f"posexplode({windows}) AS (window_no, bigrams)")
        .selectExpr("key", "-1 - window_no AS segment_no", "bigrams")
    )


def _matching_windows_expr(min_dice: Fraction) -> str:
    """Build SQL for the windows of ``bigrams`` that match template ``t``, as structs that sort best match first.

    ``hits`` holds the positions of bigrams that occur in the template. A window starts at each hit, unless it would
    contain too few hits to match.
    """
    hits = "array_compact(transform(bigrams, (bigram, at) -> if(array_contains(t.template, bigram), at, NULL)))"
    starts = let(
        "hits",
        hits,
        "filter(hits, (at, i) -> get(hits, i + t.n_needed - 1) - at < t.length)",
    )
    total_size = "(size(own) + size(t.template))"
    stop = "least(start + t.length, size(bigrams))"
    window = f"struct(-2 * n / {total_size} AS negated_dice, -n AS negated_shared, start AS start, {stop} AS stop)"
    window_or_null = f"if(2 * n * {min_dice.denominator}L >= {total_size} * {min_dice.numerator}L, {window}, NULL)"
    scored = let("n", "size(array_intersect(own, t.template))", window_or_null)
    window_at_start = let(
        "own", "array_distinct(slice(bigrams, start + 1, t.length))", scored
    )
    return f"array_compact(transform({starts}, start -> {window_at_start}))"


def _select_cue_words(words: Sequence[str], size_ratio: Fraction) -> list[str]:
    """Select template words, longest first, until any match must contain at least one of them."""
    remaining, cues = set(pairwise(words)), []
    min_overlap = math.ceil(size_ratio * len(remaining))
    for word in sorted(set(words), key=lambda word: (-len(word), word)):
        if len(remaining) < min_overlap:
            break
        remaining = {bigram for bigram in remaining if word not in bigram}
        cues.append(word)
    return cues


def _passages_expr(known_bigrams: Sequence[int]) -> str:
    """Build SQL for the spans of ``words`` in which gaps between known bigrams are at most ``MAX_PASSAGE_GAP``."""
    is_known = is_in("bigram", known_bigrams or [0])
    hits = f"array_compact(transform({ngrams('words', 2)}, (bigram, at) -> if({is_known}, at, NULL)))"
    starts = f"filter(hits, (at, i) -> (at - get(hits, i - 1) <= {MAX_PASSAGE_GAP + 1}) IS NOT TRUE)"
    ends = f"filter(hits, (at, i) -> (get(hits, i + 1) - at <= {MAX_PASSAGE_GAP + 1}) IS NOT TRUE)"
    return let(
        "hits",
        hits,
        f"zip_with({starts}, {ends}, (first, last) -> slice(words, first + 1, last - first + 2))",
    )
