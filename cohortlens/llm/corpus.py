"""Helpers for reading corpus tables and joining operator results back to their input rows."""

from __future__ import annotations

import math
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions.sql import named
from cohortlens.operators.skew import lookup_join
from cohortlens.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "benchmark": "item_id bigint, text string",
}

# Operators treat null text as empty and invalid UTF-8 bytes as the Unicode replacement character.
CLEAN_TEXT = "coalesce(make_valid_utf8(text), '')"
# Join key that distinguishes documents even when ids are null or duplicated. Only duplicate rows share a key.
DOCUMENT_KEY = "named_struct('doc_id', doc_id, 'text_hash', xxhash64(text))"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``pages`` or ``benchmark`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def estimate_num_partitions(docs: DataFrame, partition_bytes: int) -> int:
    """Estimate the partition count for about ``partition_bytes`` of text each, with at least one per core."""
    n_bytes = (
        docs.selectExpr("sum(coalesce(octet_length(text), 0) + 16)").first()[0] or 0
    )
    return max(
        docs.sparkSession.sparkContext.defaultParallelism,
        math.ceil(n_bytes / partition_bytes),
    )


def pack_and_join(
    df: DataFrame, key_expr: str, results: DataFrame, salt_col: str = "doc_id"
) -> DataFrame:
    """Pack each row into a ``row`` struct and left join ``results``, matching ``key_expr`` to its ``key`` column.

    Packing prevents name collisions between the caller's columns and the operator's. ``results`` is broadcast if
    its measured size is small enough, which avoids shuffling the texts.
    """
    return lookup_join(
        df.select(named(row="struct(*)", key=key_expr)),
        results,
        "key",
        f"row.{salt_col}",
        "left",
    )


def unpack_row(packed: DataFrame, **column_exprs: str) -> DataFrame:
    """Expand the ``row`` struct into columns, adding or replacing a column for each named SQL expression."""
    row = F.col("row")
    for name, expression in column_exprs.items():
        row = row.withField(name, F.expr(expression))
    return packed.select(row.alias("row")).select("row.*")
