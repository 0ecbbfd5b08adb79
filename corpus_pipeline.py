"""Pipeline from raw documents to training tokens: filter, deduplicate, decontaminate, redact and tokenize.

Each stage takes a session, the previous stage's output and the data folder. All but the last preserve their
input columns. The first stage drops null and empty texts, but later stages still accept them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlens.llm.corpus import read_corpus_table, resolve_tokenizer_path
from cohortlens.llm.decontamination import split_benchmark_items, drop_leaks
from cohortlens.llm.near_duplicates import drop_near_duplicates
from cohortlens.llm.pieces import encode_pieces
from cohortlens.llm.quality import filter_by_quality
from cohortlens.llm.queries import PIECE_MODEL
from cohortlens.llm.secret_scan import redact_secrets
from cohortlens.session import resolve_output_folder
from cohortlens.sources.store import Table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive, or outliers for their language and source."""
    return filter_by_quality(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (80% overlap of five-word shingles), keeping the document with the smallest ID."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain text from an item in the data folder's benchmark table."""
    return drop_leaks(
        docs, split_benchmark_items(read_corpus_table(spark, sf_dir, "benchmark"))
    )


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials with a placeholder and update ``n_chars`` where the text changes."""
    return redact_secrets(docs, length_column="n_chars")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as token IDs, verified against SentencePiece and by round-trip decoding."""
    encoded = encode_pieces(docs, resolve_tokenizer_path(PIECE_MODEL), verify=True)
    return encoded.select(
        "doc_id",
        "lang",
        "source",
        "n_tokens",
        "matches_sentencepiece",
        "round_trips",
        "ids",
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_dedup", keep_one_of_each),
    ("decontamination", keep_uncontaminated),
    ("secret_scan", hide_secrets),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Apply the stages to a folder's documents, storing each result as a Parquet table that the next stage reads.

    Rerunning with the same ``output_dir`` resumes after the last completed stage.
    """
    folder = resolve_output_folder(spark, output_dir)
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        table = Table(spark, f"{folder}/{name}")
        if not table.exists():
            table.replace(stage(spark, docs, sf_dir))
        docs = table.read()
    return docs
