"""Small synthetic corpora for the tests."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from cohortlens.llm.corpus import SCHEMAS
from cohortlens.session import create_small_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c ",
    "word",
    "  two  spaces ",
    "a\x00b \x01 c\x01d \x1c\x85\xa0 e",
    "Straße İstanbul ΟΔΟΣ ﬁne é ́e",
    "日本語のテキスト 😀👍🏽 \U0010ffff",
    "<s> </s> <unk> <0x41> <|endoftext|> ▁marked ▁▁",
]
# Column names that operators use internally.
CLASHING_COLUMNS = "row key kept size counts fences root node kind start end words bytes _salt count".split()


def generate_text(seed: int, n_words: int, vocab_size: int = 50_000) -> str:
    """Generate sentences and lines of synthetic words. Texts from different seeds have almost no overlap."""
    rng = random.Random(seed)
    words = (
        _make_word(rng.randrange(vocab_size))
        + rng.choice([" "] * 16 + [", ", ". ", ".\n"])
        for _ in range(n_words)
    )
    return "".join(words).strip()


def _make_word(word_id: int) -> str:
    return "".join("bacedifogu"[int(digit)] for digit in str(word_id)) + "n"


def documents(
    spark: SparkSession,
    texts: Iterable[str | None],
    ids: Iterable | None = None,
    **overrides,
) -> DataFrame:
    """Create a three-partition DataFrame with one row per text, numbered from 0 unless ``ids`` are given."""
    texts = list(texts)
    rows = [
        {
            "doc_id": doc_id,
            "text": text,
            "lang": "en",
            "source": "web",
            "n_chars": len(text or ""),
            **overrides,
        }
        for doc_id, text in zip(
            range(len(texts)) if ids is None else ids, texts, strict=True
        )
    ]
    return create_small_df(spark, rows, SCHEMAS["documents"]).repartition(3)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*",
        *(f"map('own', '{name}') AS {name}" for name in CLASHING_COLUMNS),
        "1 AS `a.b`",
    )


def has_own_columns(row: dict) -> bool:
    """Return whether the columns added by ``with_clashing_columns`` are unchanged."""
    return (
        all(row[name] == [("own", name)] for name in CLASHING_COLUMNS)
        and row["a.b"] == 1
    )


def collect_sorted_by_id(df: DataFrame, id_column: str = "doc_id") -> list[dict]:
    """Collect all rows in ascending ID order, nulls first."""
    return sorted(
        df.toArrow().to_pylist(),
        key=lambda row: (row[id_column] is not None, row[id_column]),
    )


def read_sorted_table(data_dir: str, name: str) -> pa.Table:
    """Read a table from a data folder, sorted by its first (ID) column."""
    table = pq.read_table(f"{data_dir}/{name}.parquet")
    return table.sort_by(table.column_names[0])
