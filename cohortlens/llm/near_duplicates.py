"""Near-duplicate document clustering with MinHash LSH, verifying every edge against the full shingle sets.

1. Documents with identical sets are collapsed to one representative, so exact duplicates add no further cost.
2. Sets whose signatures agree in a band share a bucket. Each bucket generates candidate pairs as a star graph that
   connects its smallest id (the hub) to every other member. This gives one pair per member for any bucket size.
3. Verified pairs are merged into connected components.
4. A star can miss two members that are similar to each other but not to the hub. Members of buckets that still span
   multiple components therefore go through a prefix filter, which finds all remaining edges between those components.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.sql import named
from cohortlens.llm.components import connected_components
from cohortlens.llm.corpus import CLEAN_TEXT, pack_and_join
from cohortlens.llm.minhash import compute_bucket_keys, compute_shingle_sets
from cohortlens.llm.words import to_list_array, sliced_udf
from cohortlens.operators.skew import lookup_join, salted_join
from cohortlens.session import checkpoint


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size, Jaccard threshold and LSH parameters for near-duplicate detection.

    A pair with similarity ``s`` shares no bucket with probability ``(1 - s ** band_bins) ** n_bands``. With the
    defaults, that is three in a million at 0.8 and under one in a trillion at 0.9. Lower thresholds need more bands.
    """

    shingle_words: int = 5
    threshold: Fraction = Fraction(4, 5)
    n_bands: int = 32
    band_bins: int = 5

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.n_bands, self.band_bins) < 1
            or not 0 < self.threshold <= 1
        ):
            raise ValueError(
                f"Sizes must be positive, and the threshold above 0 and at most 1: {self}"
            )

    def reached(self, n_shared: str, size: str, other_size: str) -> str:
        """Build an integer-only SQL predicate for whether sets with these sizes and overlap meet the threshold."""
        numerator, denominator = (
            Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()
        )
        return f"{denominator + numerator}L * {n_shared} >= {numerator}L * ({size} + {other_size})"


def find_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the component's smallest id) and ``kept`` for each row.

    Rows with null or blank text, or a null id, are never matched and always kept. Duplicate rows get identical
    results, and rows that share an id share their edges. Other columns are ignored.
    """
    sketches = checkpoint(_compute_sketches(docs, config))
    is_eligible = "doc_id IS NOT NULL AND size > 0"
    distinct_sets = checkpoint(
        sketches.filter(is_eligible)
        .groupBy("fingerprint")
        .agg(*named(node="min(doc_id)", n_copies="count(*)", buckets="first(buckets)"))
    )
    roots = _cluster_duplicates(docs, _build_star_edges(distinct_sets), config)
    clusters = distinct_sets.join(roots, "node", "left").filter(
        "n_copies > 1 OR root IS NOT NULL"
    )
    clusters = clusters.selectExpr("fingerprint", "coalesce(root, node) AS root")

    eligible = sketches.filter(is_eligible).drop("buckets")
    counts = distinct_sets.selectExpr("fingerprint", "n_copies AS count")
    labeled = salted_join(
        eligible, clusters, "fingerprint", "doc_id", "left", counts
    ).select("doc_id", "size", "root")
    skipped = sketches.filter(f"NOT ({is_eligible})").selectExpr(
        "doc_id", "size", "doc_id AS root"
    )
    result = labeled.union(skipped).selectExpr(
        "doc_id", "size AS n_shingles", "coalesce(root, doc_id) AS component_id"
    )
    return result.withColumn("kept", F.expr("doc_id <=> component_id"))


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster, preserving all columns.

    If several rows share a kept id, only the one whose text sorts first is kept. All rows with a null id are kept.
    """
    labels = find_near_duplicates(docs, config).filter("doc_id IS NOT NULL")
    labels_by_id = labels.groupBy(*named(key="doc_id")).agg(
        *named(kept="bool_or(kept)", n_rows="count(*)")
    )
    duplicate_ids = checkpoint(
        labels_by_id.filter("NOT kept OR n_rows > 1").drop("n_rows")
    )
    flagged = pack_and_join(docs, "bigint(doc_id)", duplicate_ids)
    result = flagged.filter("kept IS NULL").select("row")
    if not duplicate_ids.filter("kept").isEmpty():
        first_per_id = (
            flagged.filter("kept")
            .groupBy("key")
            .agg(*named(row="min_by(row, struct(row.text))"))
        )
        result = result.union(first_per_id.select("row"))
    return result.select("row.*")


def _compute_sketches(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Compute the ``size``, 128-bit ``fingerprint`` and LSH ``buckets`` of each row's shingle set."""

    def sketch_batch(texts: pa.Array) -> pa.Array:
        shingle_sets = compute_shingle_sets(texts, config.shingle_words)
        fingerprints = pa.array(
            [xxhash.xxh3_128_digest(hashes.tobytes()) for hashes in shingle_sets]
        )
        buckets = to_list_array(
            compute_bucket_keys(shingle_sets, config.n_bands, config.band_bins)
        )
        sizes = pa.array(map(len, shingle_sets), pa.int64())
        return pa.StructArray.from_arrays(
            [sizes, fingerprints, buckets], ["size", "fingerprint", "buckets"]
        )

    sketch = sliced_udf(
        lambda: sketch_batch, "size bigint, fingerprint binary, buckets array<bigint>"
    )(F.expr(CLEAN_TEXT))
    return docs.select(*named(doc_id="bigint(doc_id)"), sketch.alias("sketch")).select(
        "doc_id", "sketch.*"
    )


def _build_star_edges(distinct_sets: DataFrame) -> DataFrame:
    """Pair each ``node`` in a ``bucket`` with the bucket's ``hub`` (its smallest node), excluding self-loops."""
    members = distinct_sets.selectExpr("node", "explode(buckets) AS bucket")
    hubs = checkpoint(
        members.groupBy("bucket")
        .agg(*named(hub="min(node)", count="count(*)"))
        .filter("count > 1")
    )
    return checkpoint(
        salted_join(members, hubs.drop("count"), "bucket", "node", counts=hubs).filter(
            "node != hub"
        )
    )


def _cluster_duplicates(
    docs: DataFrame, star_edges: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the component ``root`` of each ``node`` that is connected to a smaller node."""
    pairs = checkpoint(star_edges.selectExpr("node", "hub AS other").distinct())
    shingles = _compute_candidate_shingles(
        docs, pairs.selectExpr("explode(array(node, other)) AS node").distinct(), config
    )
    roots = connected_components(_verify_pairs(pairs, shingles, config))

    labeled = star_edges.join(roots, "node", "left").selectExpr(
        "bucket", "node", "coalesce(root, node) AS component"
    )
    labeled = checkpoint(labeled)
    bucket_stats = labeled.groupBy("bucket").agg(
        *named(is_mixed="min(component) != max(component)", count="count(*)")
    )
    mixed = checkpoint(bucket_stats.filter("is_mixed"))
    if mixed.isEmpty():
        return roots
    unresolved = (
        salted_join(labeled, mixed.select("bucket"), "bucket", "node", counts=mixed)
        .drop("bucket")
        .distinct()
    )
    prefix_pairs = _find_prefix_candidates(
        checkpoint(shingles.join(unresolved, "node")), config
    )
    if prefix_pairs.isEmpty():
        return roots
    return connected_components(
        roots.union(_verify_pairs(prefix_pairs, shingles, config))
    )


def _compute_candidate_shingles(
    docs: DataFrame, nodes: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Compute full shingle sets only for documents in a candidate pair, since the sets are larger than the texts."""

    def shingle_batch(texts: pa.Array) -> pa.Array:
        return to_list_array(
            [
                hashes.view(np.int64)
                for hashes in compute_shingle_sets(texts, config.shingle_words)
            ]
        )

    texts = docs.filter("doc_id IS NOT NULL").select(
        *named(node="bigint(doc_id)"), "text"
    )
    candidates = lookup_join(texts, checkpoint(nodes), "node", "text", "left_semi")
    shingles = sliced_udf(lambda: shingle_batch, "array<bigint>")(F.expr(CLEAN_TEXT))
    return checkpoint(candidates.select("node", shingles.alias("shingles")))


def _verify_pairs(
    pairs: DataFrame, shingles: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Keep the (``node``, ``other``) pairs whose full sets meet the threshold. ``other`` may be heavily skewed."""
    others = shingles.selectExpr("node AS other", "shingles AS other_shingles")
    joined = salted_join(
        pairs.join(shingles, "node"),
        others,
        "other",
        "node",
        counts=pairs.groupBy("other").count(),
    )
    n_shared = "size(array_intersect(shingles, other_shingles))"
    return joined.filter(
        config.reached(n_shared, "size(shingles)", "size(other_shingles)")
    ).select("node", "other")


def _find_prefix_candidates(
    shingle_sets: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return a superset of the similar cross-component pairs (prefix and positional filtering, Xiao et al., 2008).

    Only shingles that occur in multiple components can be shared. Each set ranks these by descending frequency, so
    if the rarest shingle two sets share has ``rank`` r, their overlap is at most r. Sets are joined only on shingles
    whose rank could meet the threshold, and widely quoted passages have low ranks. Sets are first joined to whole
    components, so the members of one large component are never paired with each other.
    """
    tokens = shingle_sets.selectExpr(
        "node", "component", "size(shingles) AS size", "explode(shingles) AS shingle"
    )
    shingle_stats = tokens.groupBy("shingle").agg(
        *named(is_mixed="min(component) != max(component)", count="count(*)")
    )
    shared = checkpoint(shingle_stats.filter("is_mixed").drop("is_mixed"))
    rank = F.row_number().over(
        Window.partitionBy("node").orderBy(F.desc("count"), "shingle")
    )
    ranked = (
        salted_join(tokens, shared, "shingle", "node", counts=shared)
        .withColumn("rank", rank)
        .drop("count")
    )
    probe_prefixes = checkpoint(ranked.filter(config.reached("rank", "size", "rank")))
    postings = probe_prefixes.filter(config.reached("rank", "size", "size")).select(
        named(
            posting="struct(shingle, component)",
            other="node",
            other_size="size",
            other_rank="rank",
        )
    )
    can_match = "other_size <= size AND " + config.reached(
        "least(rank, other_rank)", "size", "other_size"
    )

    bounds = postings.groupBy("posting").agg(
        *named(other_size="min(other_size)", other_rank="max(other_rank)")
    )
    matches = salted_join(
        probe_prefixes,
        bounds.withColumn("shingle", F.col("posting.shingle")),
        "shingle",
        "node",
    )
    matches = checkpoint(
        matches.filter(f"component != posting.component AND {can_match}")
    )
    pairs = salted_join(
        matches.select("posting", "node", "size", "rank"), postings, "posting", "node"
    ).filter(can_match)
    return checkpoint(pairs.select("node", "other").distinct())
