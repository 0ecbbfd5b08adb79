"""Tests for stored tables, the run log, CSV files, datasets, saved models and the shared folder."""

import gzip
from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pytest

from cohortlens.jobs.ingest import ingest_csv_folder
from cohortlens.ml import trees
from cohortlens.operators.ordering import newest
from cohortlens.plans.quality import csv_type_inference
from cohortlens.session import resolve_output_folder, get_shared_folder, create_small_df
from cohortlens.sources.store import Table
from cohortlens.sources.tables import read_table
from tests.comparing import assert_same_rows, to_tuples


def test_failed_write_preserves_previous_version(spark, out):
    table = Table(spark, out).replace(spark.range(3))
    with pytest.raises(Exception, match="stopped by the test"):
        table.replace(
            spark.range(100).selectExpr(
                "IF(id = 99, raise_error('stopped by the test'), id) AS id"
            )
        )
    assert_same_rows(to_tuples(table.read()), [(0,), (1,), (2,)])
    assert_same_rows(
        to_tuples(table.replace(table.read().filter("id > 1")).read()), [(2,)]
    )


def test_append_upserts_by_key_compacts_and_ignores_replayed_batches(spark, out):
    table = Table(spark, out, merge=partial(newest, keys=["key"], version=["batch"]))
    for batch_id in sorted([*range(10), 3, 7]):
        table.append(
            create_small_df(
                spark, [{"key": batch_id % 4, "batch": batch_id}], "key int, batch int"
            ),
            batch_id,
        )
    assert_same_rows(to_tuples(table.read()), [(0, 8), (1, 9), (2, 6), (3, 7)])
    assert len(table.folders()) == 3


def test_reading_missing_table_raises(spark, out):
    with pytest.raises(FileNotFoundError):
        Table(spark, out).read()


def test_output_defaults_to_checkpoint_dir_which_is_required_on_clusters(spark):
    assert Path(resolve_output_folder(spark, None)).parent == Path(
        spark.conf.get("spark.checkpoint.dir")
    )
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)
