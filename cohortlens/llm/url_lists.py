"""Time-versioned block and allow lists: each capture is classified by the entries active at its fetch time.

A list entry has ``list_name``, ``pattern``, ``action`` ('block', 'allow' or 'remove'), ``effective_at`` and,
optionally, ``expires_at``. A pattern is a host, which also matches its subdomains, and optionally a path, which
matches everything below it, or a path with a query, which must match exactly. Scheme, user, port, fragment, host
case and empty path segments are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.sql import named, struct
from cohortlens.llm.corpus import unpack_row, pack_and_join
from cohortlens.llm.expressions import let, regex_literal
from cohortlens.operators.skew import SALT, lookup_join, add_join_salts
from cohortlens.session import checkpoint

# Capture groups: host, path, query.
_URL_PATTERN = regex_literal(
    r"^\s*(?:(?:[A-Za-z][\w+.-]*:)?//)?(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s]*)(?::\d*)?([^?#\s]*)(\?[^#\s]+)?"
)
_CAPTURE_KEY = "named_struct('url', url, 'at', unix_micros(timestamp(fetched_at)))"
_ALWAYS, _NEVER = f"{-(2**63)}L", f"{2**63 - 1}L"


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Build non-overlapping ``action`` validity intervals per ``list_name`` and normalised ``pattern``.

    An entry is valid from ``effective_at`` (unbounded if null) until it expires or the list's next entry for the
    pattern takes effect. ``valid_from`` is inclusive and ``valid_to`` exclusive, both in epoch microseconds. Ties on
    effective time are broken by action ('remove', then 'block', then 'allow') and then by latest expiry. Entries
    are deduplicated, and those with no host or an unknown action are dropped.
    """
    expiry = (
        "unix_micros(timestamp(expires_at))"
        if "expires_at" in entries.columns
        else "NULL"
    )
    pattern = "concat_ws('/', concat_ws('.', part.labels), part.segments) || part.query"
    deduplicated = (
        entries.filter("action IN ('block', 'allow', 'remove')")
        .withColumn("part", F.expr(_url_parts_expr("pattern")))
        .filter("size(part.labels) > 0")
        .groupBy(
            "list_name",
            *named(
                pattern=pattern,
                n_labels="size(part.labels)",
                n_segments="size(part.segments)",
            ),
            *named(
                valid_from=f"coalesce(unix_micros(timestamp(effective_at)), {_ALWAYS})"
            ),
        )
        .agg(
            *named(
                entry=f"max({struct(action='action', expiry=f'coalesce({expiry}, {_NEVER})')})"
            )
        )
    )
    next_valid_from = F.lead("valid_from").over(
        Window.partitionBy("list_name", "pattern").orderBy("valid_from")
    )
    return (
        deduplicated.withColumns(
            {
                "valid_to": F.least("entry.expiry", next_valid_from),
                "action": F.col("entry.action"),
            }
        )
        .filter("action != 'remove' AND valid_from < valid_to")
        .drop("entry")
    )


def classify_captures(
    captures: DataFrame, entries: DataFrame, id_column: str = "page_id"
) -> DataFrame:
    """Classify each row's ``url`` against the list entries active as of its ``fetched_at``.

    ``n_active`` counts the active entries that match the URL. The most specific one takes precedence: the longest
    host, then the longest path, then 'block', then the last list name. ``blocked`` reflects its action, and
    ``list_name``, ``pattern`` and ``listed_since`` identify it. A row with a null URL or time matches nothing and
    isn't blocked. All rows are preserved, including duplicates, and existing columns with these names are overwritten.
    """
    intervals = checkpoint(build_validity_intervals(entries))
    active_entries = _as_of_join(_match_rules(captures, intervals), intervals)
    classifications = active_entries.groupBy(*named(key="capture")).agg(
        *named(n_active="count(*)", decisive="max(entry)")
    )
    return unpack_row(
        pack_and_join(captures, _CAPTURE_KEY, checkpoint(classifications), id_column),
        blocked="decisive.action <=> 'block'",
        list_name="decisive.list_name",
        pattern="decisive.pattern",
        listed_since=f"timestamp_micros(nullif(decisive.valid_from, {_ALWAYS}))",
        n_active="coalesce(n_active, 0)",
    )


def _url_parts_expr(url: str) -> str:
    return struct(
        labels=f"filter(split(lower(regexp_extract({url}, {_URL_PATTERN}, 1)), '[.]'), label -> label NOT IN ('', '*'))",
        segments=f"array_remove(split(regexp_extract({url}, {_URL_PATTERN}, 2), '/'), '')",
        query=f"regexp_extract({url}, {_URL_PATTERN}, 3)",
    )


def _match_rules(captures: DataFrame, intervals: DataFrame) -> DataFrame:
    """Join each distinct ``capture`` to every ``rule`` (list name and pattern) matching its URL, regardless of time."""
    # No suffix or prefix longer than the longest pattern can match, which bounds the work on pathological URLs.
    max_labels, max_segments = intervals.selectExpr(
        "nvl(max(n_labels), 1)", "nvl(max(n_segments), 0)"
    ).first()
    hosts = f"transform(slice(part.labels, 1, {max_labels}), (_, i) -> concat_ws('.', slice(part.labels, -i - 1, i + 1)))"
    depths = f"sequence(0, least(size(part.segments), {max_segments}))"
    prefixes = f"transform({depths}, depth -> concat_ws('/', host, slice(part.segments, 1, depth)))"
    exact_pattern = "concat_ws('/', host, part.segments) || part.query"
    patterns = f"array_distinct(flatten(transform({hosts}, host -> array_append({prefixes}, {exact_pattern}))))"
    candidates = captures.filter("url IS NOT NULL AND fetched_at IS NOT NULL").select(
        named(
            capture=_CAPTURE_KEY,
            pattern=f"explode({let('part', _url_parts_expr('url'), patterns)})",
        )
    )
    matches = lookup_join(
        candidates,
        checkpoint(intervals.select("pattern", "list_name").distinct()),
        "pattern",
        "capture",
    )
    return checkpoint(
        matches.selectExpr("capture", "struct(list_name, pattern) AS rule").distinct()
    )


def _as_of_join(matches: DataFrame, intervals: DataFrame) -> DataFrame:
    """Return each match's active ``entry``: its rule's latest interval as of the capture time, unless it has ended.

    Matches and intervals are unioned and windowed by rule, which avoids joining each match to the rule's full
    history. Skewed rules are salted to spread their matches over several window partitions.
    """
    entry = "struct(n_labels, length(pattern) AS n_chars, action, list_name, pattern, valid_from, valid_to)"
    interval_starts = intervals.select(
        named(rule="struct(list_name, pattern)", at="valid_from", entry=entry)
    )
    matches, interval_starts = add_join_salts(
        matches.withColumn("at", F.col("capture.at")),
        interval_starts,
        "rule",
        "capture",
    )
    as_of_window = (
        Window.partitionBy("rule", SALT)
        .orderBy("at", F.col("entry").isNull())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        matches.unionByName(interval_starts, allowMissingColumns=True)
        .select(
            "capture",
            F.last("entry", ignorenulls=True).over(as_of_window).alias("entry"),
        )
        .filter("capture.at < entry.valid_to")
    )
