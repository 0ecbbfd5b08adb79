"""End-to-end pipeline test on a corpus with one synthetic case per stage."""

from __future__ import annotations

import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from cohortlens.llm.corpus import SCHEMAS, resolve_tokenizer_path
from cohortlens.llm.queries import PIECE_MODEL
from cohortlens.sources.store import Table
from tests.llm.corpora import collect_sorted_by_id, documents, generate_text


def write_data_folder(spark, data_dir, texts: list, benchmark: list) -> str:
    documents(spark, texts, lang=None).write.parquet(f"{data_dir}/documents.parquet")
    spark.createDataFrame(
        list(enumerate(benchmark)), SCHEMAS["benchmark"]
    ).write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_applies_all_stages_and_skips_them_on_rerun(spark, tmp_path, out, monkeypatch):
    clean_texts = [generate_text(seed, 200) for seed in range(20)]
    benchmark_item = generate_text(50, 30)
    text_with_secret = f'{generate_text(51, 200)} token = "made-up-for-this-test"'
    cases = [
        text_with_secret,
        f"{generate_text(52, 200)} {benchmark_item}",
        clean_texts[0] + " again",
        clean_texts[1].replace(" ", "### "),
        "",
        None,
    ]
    data_dir = write_data_folder(
        spark, tmp_path, [*clean_texts, *cases], [benchmark_item]
    )

    rows = collect_sorted_by_id(corpus_pipeline.run(spark, data_dir, out))
    decoded = SentencePieceProcessor(
        model_file=resolve_tokenizer_path(PIECE_MODEL)
    ).decode([row["ids"] for row in rows])
    assert decoded == [
        *clean_texts,
        text_with_secret.replace("made-up-for-this-test", "[REDACTED]"),
    ]
    stage_dfs = [
        Table(spark, f"{out}/{name}").read() for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert [
        [row["doc_id"] for row in collect_sorted_by_id(df)] for df in stage_dfs
    ] == [list(range(n)) for n in (23, 22, 21, 21)]
    assert all(df.dtypes == documents(spark, []).dtypes for df in stage_dfs)

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, pytest.fail) for name, _ in corpus_pipeline.STAGES],
    )
    assert collect_sorted_by_id(corpus_pipeline.run(spark, data_dir, out)) == rows
