"""Main text extraction from web pages using tag path ratios (based on Wu et al., 2013 and 2016).

An article's paragraphs share a tag path with high text length and punctuation counts, both in total and per block.
Menus and notices have different paths. For each page:

1. *Aggregate* text length and punctuation count by path.
2. *Fuse* both totals and both per-block ratios into one score, weighted by the path's semantic markup.
3. *Smooth* scores across neighboring paths, so headings, lists and quotes inherit from nearby paragraphs.
4. *Threshold* paths relative to the best score, and keep every block of the selected paths regardless of length.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.html_blocks import HEADINGS, Block, TagPath, parse_blocks
from cohortlens.llm.words import sliced_udf

# Fraction of a score that propagates to a parent or child layout element.
SMOOTHING = 0.5
# Weight applied to a path outside any article or main element, and again to one outside the headline section.
PERIPHERAL_WEIGHT = 0.02
# A headline's section is its nearest ancestor that contains more than this fraction of the prose.
MIN_HEADLINE_SECTION_RATIO = 0.1
MAX_LINK_DENSITY = 0.6

_PUNCTUATION = re.compile("[.,;:!?。、，；：！？،؛؟।]")


def extract_main_text(pages: DataFrame, min_score_ratio: float = 0.25) -> DataFrame:
    """Add or replace the ``text`` column with the article extracted from each full ``html`` page, without a shuffle.

    A path counts as content if it scores at least ``min_score_ratio`` times the best score. Character references
    are decoded, whitespace within a block is collapsed, and blocks are joined with a blank line. Null or empty HTML
    and boilerplate-only pages yield an empty string. All rows are preserved, including duplicates.
    """

    def extract_batch(batch: pa.Array) -> pa.Array:
        return pa.array(
            [extract_article(html, min_score_ratio) for html in batch.to_pylist()],
            pa.string(),
        )

    return pages.withColumn(
        "text",
        sliced_udf(lambda: extract_batch, "string")(
            F.expr("nvl(make_valid_utf8(html), '')")
        ),
    )


def extract_article(html: str, min_score_ratio: float = 0.25) -> str:
    """Extract the article text from a single HTML page."""
    paths, blocks = parse_blocks(html)
    blocks = _remove_boilerplate(paths, blocks)
    n_blocks = _sum_by_path(blocks, lambda block: 1)
    n_chars = _sum_by_path(blocks, lambda block: len(block.text))
    n_punct = _sum_by_path(blocks, lambda block: len(_PUNCTUATION.findall(block.text)))
    n_non_link = _sum_by_path(
        blocks, lambda block: len(block.text) - block.n_link_chars
    )

    headline_paths = _find_headline_section_paths(paths, n_non_link)
    weights = _compute_path_weights(paths, headline_paths)
    containers = _find_containers(paths, headline_paths)
    scores = {}
    for path, n in n_blocks.items():
        if (
            n_non_link[path] >= (1 - MAX_LINK_DENSITY) * n_chars[path]
            or path.tag in HEADINGS
        ):
            features = (
                n_non_link[path],
                n_non_link[path] / n,
                1 + n_punct[path],
                1 + n_punct[path] / n,
            )
            # An article's paragraphs share one container, while each comment or teaser has its own.
            n_containers = containers[path.parent or path].n_elements
            scores[path] = weights[path] * math.sqrt(math.prod(features)) / n_containers
    smoothed = _smooth_scores(paths, containers, scores)
    threshold = min_score_ratio * max(smoothed.values(), default=0)
    return "\n\n".join(
        block.text for block in blocks if smoothed.get(block.path, 0) >= threshold > 0
    )


def _sum_by_path(
    blocks: Iterable[Block], value_fn: Callable[[Block], int]
) -> Counter[TagPath]:
    totals = Counter()
    for block in blocks:
        totals[block.path] += value_fn(block)
    return totals


def _sum_subtrees(
    paths: Sequence[TagPath], counts: Counter[TagPath]
) -> Counter[TagPath]:
    """Return each path's count plus the counts of all its descendants."""
    totals = counts.copy()
    for path in reversed(paths[1:]):
        totals[path.parent] += totals[path]
    return totals


def _select_subtrees(
    paths: Sequence[TagPath], predicate: Callable[[TagPath], bool]
) -> set[TagPath]:
    """Return the paths that satisfy ``predicate``, along with all their descendants."""
    selected = set()
    for path in paths:
        if path.parent in selected or predicate(path):
            selected.add(path)
    return selected


def _remove_boilerplate(
    paths: Sequence[TagPath], blocks: Sequence[Block]
) -> list[Block]:
    """Drop blocks in elements marked as boilerplate, exempting page-level wrappers and article headlines."""
    n_non_link = _sum_subtrees(
        paths, _sum_by_path(blocks, lambda block: len(block.text) - block.n_link_chars)
    )
    n_landmarks = _sum_subtrees(
        paths, Counter(path for path in paths if path.tag in ("h1", "main"))
    )
    n_regions = _sum_subtrees(
        paths,
        Counter(path for path in paths if path.is_furniture or path.tag == "article"),
    )

    def is_wrapper(path: TagPath) -> bool:
        has_main_content = (
            n_landmarks[path] > 0 and 2 * n_non_link[path] > n_non_link[paths[0]]
        )
        has_all_content = (
            n_regions[path] > 1 and n_non_link[path] == n_non_link[paths[0]]
        )
        return path.tag in ("article", "div", "form", "main", "section") and (
            has_main_content or has_all_content
        )

    boilerplate = _select_subtrees(
        paths, lambda path: path.is_furniture and not is_wrapper(path)
    )
    article_paths = _select_subtrees(
        paths, lambda path: path.tag == "article" and path not in boilerplate
    )
    dropped_paths = boilerplate - {path for path in article_paths if path.tag == "h1"}
    return [block for block in blocks if block.path not in dropped_paths]


def _find_headline_section_paths(
    paths: Sequence[TagPath], n_non_link: Counter[TagPath]
) -> set[TagPath]:
    """Return the paths within the nearest element that contains both a headline and prose."""
    prose_counts = Counter(
        {path: n for path, n in n_non_link.items() if path.tag not in HEADINGS}
    )
    n_prose = _sum_subtrees(paths, prose_counts)
    section_roots = set()
    for path in n_non_link:
        if path.tag == "h1":
            while (
                path.parent
                and n_prose[path] <= MIN_HEADLINE_SECTION_RATIO * n_prose[paths[0]]
                and path.tag != "article"
            ):
                path = path.parent
            section_roots.add(path)
    return _select_subtrees(paths, section_roots.__contains__)


def _compute_path_weights(
    paths: Sequence[TagPath], headline_paths: set[TagPath]
) -> dict[TagPath, float]:
    """Compute weights that favor paths inside an ``article`` or ``main`` element and paths in a headline section."""
    regions = (
        _select_subtrees(paths, lambda path: path.tag in ("article", "main")),
        headline_paths,
    )
    return {
        path: PERIPHERAL_WEIGHT ** sum(path not in region for region in regions)
        for path in paths
    }


def _find_containers(
    paths: Sequence[TagPath], headline_paths: set[TagPath]
) -> dict[TagPath, TagPath]:
    """Map each path to its innermost article, falling back to its innermost layout element.

    Sections in ``main`` or under a headline are parts of one text, so their contents map to the enclosing container.
    """
    main_paths = headline_paths | _select_subtrees(
        paths, lambda path: path.tag == "main"
    )
    section_paths = _select_subtrees(
        paths, lambda path: path.tag == "section" and path.parent in main_paths
    )
    containers = {paths[0]: paths[0]}
    for path in paths[1:]:
        parent_container = containers[path.parent]
        is_article_part = parent_container.tag == "article" or (
            path in section_paths and path.tag != "main"
        )
        inherits_container = not path.is_layout or (
            is_article_part and path.tag != "article"
        )
        containers[path] = parent_container if inherits_container else path
    return containers


def _smooth_scores(
    paths: Sequence[TagPath],
    containers: dict[TagPath, TagPath],
    scores: dict[TagPath, float],
) -> dict[TagPath, float]:
    """Assign each path the highest score in its container.

    A fraction of that score propagates one container up and any number down, but not across article or page boundaries.
    """
    max_scores, child_scores = Counter(), Counter()
    for path, score in scores.items():
        max_scores[containers[path]] = max(max_scores[containers[path]], score)
    for path in paths[1:]:
        parent_container = containers[path.parent]
        if (
            containers[path] is path
            and path.tag not in ("article", "main")
            and parent_container is not paths[0]
        ):
            child_scores[parent_container] = max(
                child_scores[parent_container], SMOOTHING * max_scores[path]
            )
            max_scores[path] = max(
                max_scores[path], SMOOTHING * max_scores[parent_container]
            )
    return {
        path: max(max_scores[containers[path]], child_scores[containers[path]])
        for path in scores
    }
