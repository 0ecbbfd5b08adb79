"""Credential detection and redaction in pure Spark SQL.

*Strong* candidates are identifiable by pattern alone. Others, such as a short password, a username, a host or forty
random characters, only form a credential in combination. These *weak* candidates are reported only if an interval
join finds a complementary candidate nearby in the same scope: a paragraph, or a ``[section]`` of a config file.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.sql import array, case, literal, named, is_in, struct
from cohortlens.llm.corpus import DOCUMENT_KEY, CLEAN_TEXT, unpack_row, pack_and_join
from cohortlens.llm.expressions import let, regex_literal
from cohortlens.session import checkpoint


class Detector(NamedTuple):
    """A regex detection rule.

    Group 1 of ``pattern`` captures the candidate and must end the match. The candidate must also match ``check``.
    """

    kind: str
    pattern: str
    check: str = ""


_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
DETECTORS = (
    Detector(
        "assign",
        rf"(?i)(?:password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}([A-Za-z0-9+/_.=-]+)",
        "^.{8}",
    ),
    Detector("access", "(AKIA[A-Z0-9]{12,})"),
    Detector("hex", "([0-9a-f]{32,})"),
    Detector(
        "key",
        "([A-Za-z0-9+/_-]{30,}={0,2})",
        "^(?=.{30,88}$)(?=.*[a-z])(?=.*[A-Z])(?=.*[0-9+/])",
    ),
    Detector(
        "password",
        rf"""(?i)p(?<![a-z]p)(?:assword|asswd|ass|wd){_ASSIGNMENT_PATTERN}([^\s"',;\[][^\s"',;]{{2,}})""",
    ),
    Detector("password", r"://[\w.%-]*:([^\s/@\[]+)(?=@)"),
    Detector(
        "user",
        rf"(?i)(?<![a-z])(?:user(?:_?name|[_\x20]?id)?|login|uid){_ASSIGNMENT_PATTERN}([\w.@-]+)",
    ),
    Detector("user", r"://([\w.%-]+)(?=:[^\s/@]+@)"),
    Detector(
        "client",
        rf"(?i)(?:account|app|client)[_-]?s?id{_ASSIGNMENT_PATTERN}([\w.-]{{6,}})",
    ),
    Detector(
        "endpoint",
        rf"(?i)(?:endpoint|host(?:name)?|server){_ASSIGNMENT_PATTERN}(?![a-z+]+://)([\w.-]*\w(?::\d+)?)",
    ),
    Detector("endpoint", r"://(?:[^\s/@]*@)?([\w.-]*\w(?::\d+)?)"),
)
KINDS = tuple(dict.fromkeys(detector.kind for detector in DETECTORS))
STRONG_KINDS = ("assign", "access", "hex")
# Kinds that grant access. The other kinds only identify a credential's owner or endpoint.
SENSITIVE_KINDS = (*STRONG_KINDS, "key", "password")
# Pairs of kinds that together form a credential.
COMPLEMENTARY_KINDS = (
    ("access", "key"),
    ("access", "endpoint"),
    ("client", "assign"),
    ("client", "hex"),
    ("client", "key"),
    ("user", "assign"),
    ("user", "password"),
    ("endpoint", "assign"),
    ("endpoint", "password"),
)
MAX_GAP = 256

_SCOPE_BREAK = Detector("break", r"(\n)(?=[\x20\t\r]*\n|\[[\w\x20.-]+\]\r?\n)")


def find_secrets(docs: DataFrame, max_gap: int = MAX_GAP) -> DataFrame:
    """Add or overwrite a ``secrets`` column with the ``kind``, ``start`` and ``end`` of each finding in ``text``.

    Offsets are zero-based code point positions, end-exclusive, and cover the value without its label;
    ``match_start`` is the start of the full match, including the label. Findings are sorted by start, then in
    ``KINDS`` order; findings of different kinds may overlap. ``linked`` is true if a complementary candidate is within
    ``max_gap`` characters, which is required for weak kinds. Null or empty text has no findings. All rows are
    preserved, including those with a null or duplicate ``doc_id``.
    """
    span_expr = "struct(start, kind_no, kind, end, linked, match_start)"
    output_struct = "struct(s.kind, s.start, s.end, s.linked, s.match_start)"
    sorted_spans = (
        f"transform(sort_array(collect_list({span_expr})), s -> {output_struct})"
    )
    findings = checkpoint(
        _detect_secrets(docs, max_gap).groupBy("key").agg(*named(secrets=sorted_spans))
    )
    return unpack_row(
        pack_and_join(docs, DOCUMENT_KEY, findings),
        secrets="coalesce(secrets, array())",
    )


def redact_secrets(
    docs: DataFrame,
    placeholder: str = "[REDACTED]",
    max_gap: int = MAX_GAP,
    length_column: str | None = None,
) -> DataFrame:
    """Replace each ``SENSITIVE_KINDS`` finding in ``text`` with the placeholder, merging overlapping spans.

    All rows and columns are preserved. Rows without findings, including those with null text, are unchanged.
    For redacted rows, ``length_column`` (if given) is updated to the new text length.
    """
    span_window = Window.partitionBy("key").orderBy("start_byte", "end_byte")
    prev_max_end = F.coalesce(
        F.max("end_byte").over(span_window.rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(-1),
    )
    preceding_gap = "if(start_byte > covered, struct(greatest(covered, 0) AS start, start_byte AS end), NULL)"
    retained_ranges = (
        _detect_secrets(docs, max_gap)
        .filter(is_in("kind", SENSITIVE_KINDS))
        .withColumn("covered", prev_max_end)
        .groupBy("key")
        .agg(
            *named(
                kept=f"sort_array(collect_list({preceding_gap}))", rest="max(end_byte)"
            )
        )
    )
    # Slice by bytes: seeking to a byte offset takes constant time, while a character offset scans from the start.
    segments_expr = "transform(kept, part -> string(substr(bytes, part.start + 1, part.end - part.start)))"
    redacted_expr = f"array_join(array_append({segments_expr}, string(substr(bytes, rest + 1))), {literal(placeholder)})"
    joined = pack_and_join(docs, DOCUMENT_KEY, checkpoint(retained_ranges)).select(
        "*", "row.text"
    )
    redacted = joined.withColumn(
        "text",
        F.expr(
            f"if(kept IS NULL, text, {let('bytes', f'binary({CLEAN_TEXT})', redacted_expr)})"
        ),
    )
    length_update = (
        {length_column: f"if(kept IS NULL, row.{length_column}, length(text))"}
        if length_column
        else {}
    )
    return unpack_row(redacted, text="text", **length_update)


def _detect_secrets(docs: DataFrame, max_gap: int) -> DataFrame:
    """Return strong candidates, plus weak ones that have a complement and don't duplicate a strong candidate's span.

    The interval join is an equi-join on bins of ``max_gap`` characters, so each candidate is compared only with
    nearby candidates, regardless of how many the document has.
    """
    candidates = checkpoint(_find_candidates(docs))
    bin_size = max(max_gap, 1)
    pairs = [*COMPLEMENTARY_KINDS, *(pair[::-1] for pair in COMPLEMENTARY_KINDS)]
    complements = case(
        "kind",
        {kind: array(literal(b) for a, b in pairs if a == kind) for kind in KINDS},
    )
    search_ranges = (
        candidates.select(
            "key",
            "scope",
            "kind",
            *named(low=f"start - {max_gap}", high=f"end + {max_gap}"),
        )
        .withColumn("kind", F.expr(f"explode({complements})"))
        .withColumn(
            "stretch",
            F.expr(
                f"explode(sequence(greatest(low, 0) DIV {bin_size}, high DIV {bin_size}))"
            ),
        )
        .alias("reach")
    )
    binned = candidates.withColumn(
        "stretch",
        F.expr(f"explode(sequence(start DIV {bin_size}, end DIV {bin_size}))"),
    )
    join_conditions = [
        F.expr(f"own.{name} = reach.{name}")
        for name in ("key", "scope", "kind", "stretch")
    ]
    linked = binned.alias("own").join(
        search_ranges,
        [*join_conditions, F.expr("start <= high AND end >= low")],
        "left_semi",
    )

    join_keys = ["key", "kind", "start", "end"]
    is_strong = is_in("kind", STRONG_KINDS)
    return (
        candidates.join(
            linked.select(*join_keys, F.lit(True).alias("linked")).distinct(),
            join_keys,
            "left",
        )
        .fillna({"linked": False})
        .filter(f"linked OR {is_strong}")
        .withColumn(
            "kind_no", F.expr(f"array_position({array(map(literal, KINDS))}, kind)")
        )
        .withColumn(
            "place",
            F.row_number().over(
                Window.partitionBy("key", "start", "end").orderBy("kind_no")
            ),
        )
        .filter(f"place = 1 OR {is_strong}")
    )


def _find_candidates(docs: DataFrame) -> DataFrame:
    """Return every candidate with its offsets and ``scope``, for documents that match a sensitive pattern.

    Spark's regex functions return matches but not their offsets. Splitting on the same pattern yields the gaps
    between matches, and the running total of gap and match lengths gives each match's end offset.
    """
    prefilter = " OR ".join(
        f"text RLIKE {regex_literal(d.pattern)}"
        for d in DETECTORS
        if d.kind in SENSITIVE_KINDS
    )
    matches = (
        docs.filter(prefilter)
        .select(named(key=DOCUMENT_KEY, text=CLEAN_TEXT))
        .selectExpr(
            "key",
            f"inline(concat({', '.join(map(_matches_expr, enumerate([*DETECTORS, _SCOPE_BREAK])))}))",
        )
        .distinct()
        .repartition("key")
    )
    running_window = Window.partitionBy("key", "detector").orderBy("match_no")
    scope = F.count_if(F.col("kind") == _SCOPE_BREAK.kind).over(
        Window.partitionBy("key").orderBy("end")
    )
    start_columns = named(
        start="end - size",
        start_byte="end_byte - n_bytes",
        match_start="end - match_size",
    )
    return (
        matches.withColumns(
            {
                "end": F.sum("step").over(running_window),
                "end_byte": F.sum("step_bytes").over(running_window),
            }
        )
        .withColumn("scope", scope)
        .filter(f"passes AND kind != '{_SCOPE_BREAK.kind}'")
        .select("key", "scope", "kind", "end", "end_byte", *start_columns)
    )


def _matches_expr(numbered: tuple[int, Detector]) -> str:
    detector_index, (kind, pattern, check) = numbered
    match_struct = struct(
        detector=str(detector_index),
        kind=literal(kind),
        match_no="i",
        step="length(gaps[i]) + length(wholes[i])",
        step_bytes="octet_length(gaps[i]) + octet_length(wholes[i])",
        size="length(value)",
        match_size="length(wholes[i])",
        n_bytes="octet_length(value)",
        passes=f"value RLIKE {regex_literal(check)}",
    )
    matches = f"transform(regexp_extract_all(text, {regex_literal(pattern)}, 1), (value, i) -> {match_struct})"
    with_full_matches = let(
        "wholes", f"regexp_extract_all(text, {regex_literal(pattern)}, 0)", matches
    )
    return let("gaps", f"split(text, {regex_literal(pattern)})", with_full_matches)
