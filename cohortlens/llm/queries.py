"""Queries that run the corpus operators on full tables in a data directory, returning one row per document or page."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions.sql import array, literal, named, is_in, struct
from cohortlens.llm.backoff import score_documents
from cohortlens.llm.corpus import read_corpus_table, resolve_tokenizer_path
from cohortlens.llm.decontamination import split_benchmark_items, find_leaks
from cohortlens.llm.license_scan import find_licenses
from cohortlens.llm.main_text import extract_main_text
from cohortlens.llm.near_duplicates import SimilarityConfig, find_near_duplicates
from cohortlens.llm.pieces import encode_pieces
from cohortlens.llm.quality import evaluate_quality
from cohortlens.llm.secret_scan import KINDS, STRONG_KINDS, find_secrets
from cohortlens.llm.token_files import read_token_files, write_token_files
from cohortlens.session import repartition_small_scan, resolve_output_folder

PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
EOS_TOKEN_ID = 2


def piece_encodings(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids with the results of the parity and round-trip checks."""
    encoded = encode_pieces(
        _read_documents(spark, data_dir),
        resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir),
        verify=True,
    )
    return encoded.select(
        "doc_id", "n_tokens", "matches_sentencepiece", "round_trips", "ids"
    )


def token_record_digests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents as token files, read them back, and return each record's token offset, length and CRC-32."""
    folder = f"{resolve_output_folder(spark, output_dir)}/tokens"
    tokenizer_path = resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    write_token_files(
        read_corpus_table(spark, data_dir, "documents"),
        folder,
        tokenizer_path,
        EOS_TOKEN_ID,
    )
    digests = named(n_tokens="octet_length(ids) DIV 4", ids_crc32="crc32(ids)")
    return read_token_files(spark, folder, packed=True).select(
        "doc_id", "start", *digests
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's article text with boilerplate removed."""
    extracted = extract_main_text(
        repartition_small_scan(read_corpus_table(spark, data_dir, "pages"))
    )
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def backoff_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a leave-one-out trigram model built from all other documents."""
    return score_documents(read_corpus_table(spark, data_dir, "documents"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality counts and whether it passes the base rule and its language and source fences."""
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    evaluated = evaluate_quality(_read_documents(spark, data_dir))
    return evaluated.select(
        "doc_id", *count_columns, "base_failed", "kept", "outliers", "basis"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using an 80% similarity threshold on word bigrams."""
    return find_near_duplicates(
        _read_documents(spark, data_dir), SimilarityConfig(shingle_words=2)
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's best-matching license with its Dice coefficient, plus all detected licenses."""
    return find_licenses(read_corpus_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "get(licenses, 0).license_id AS license_id",
        "get(licenses, 0).dice AS dice",
        "bigint(size(licenses)) AS n_licenses",
        "array_join(licenses.license_id, ',') AS license_ids",
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report credentials per document: counts and a digest of the strong findings, plus the spans of all findings.

    A strong finding's span covers the full regex match, so an assignment starts at its keyword.
    """
    span_expr = struct(
        start=f"if({is_in('s.kind', STRONG_KINDS)}, s.match_start, s.start)",
        kind_no=f"array_position({array(map(literal, KINDS))}, s.kind)",
        **{name: f"s.{name}" for name in ("kind", "end", "linked")},
    )
    format_spans = "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')".format
    strong_secrets = f"filter(secrets, s -> {is_in('s.kind', STRONG_KINDS)})"
    findings = find_secrets(read_corpus_table(spark, data_dir, "documents"))
    return findings.select(
        "doc_id", *named(secrets=f"sort_array(transform(secrets, s -> {span_expr}))")
    ).select(
        "doc_id",
        *named(
            **{
                f"n_{kind}": f"bigint(size(filter(secrets, s -> s.kind = '{kind}')))"
                for kind in STRONG_KINDS
            }
        ),
        *named(
            base_sha256=f"sha2({format_spans(strong_secrets)}, 256)",
            spans=format_spans("secrets"),
        ),
        *named(n_linked="bigint(size(filter(secrets, s -> s.linked)))"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination per document, with the matched items and maximum question and answer overlap."""
    items = split_benchmark_items(read_corpus_table(spark, data_dir, "benchmark"))
    return find_leaks(_read_documents(spark, data_dir), items).selectExpr(
        "doc_id",
        "size(leaks) > 0 AS contaminated",
        "bigint(size(leaks)) AS n_items",
        "array_join(transform(leaks, leak -> string(leak.item_id)), ',') AS item_ids",
        *(
            f"array_max(leaks.{name}) AS {name}"
            for name in ("score", "question_overlap", "answer_overlap")
        ),
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(read_corpus_table(spark, data_dir, "documents"))
