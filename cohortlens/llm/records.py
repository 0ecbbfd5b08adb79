"""Read and write length-delimited binary records with TFRecord framing, indexed by byte offset.

Record layout: payload length (8 bytes), masked CRC-32C of the length (4), payload, and masked CRC-32C of the
payload (4), all little-endian. Tasks access the files through ``pyarrow.fs``, so the folder may be on a shared
mount, HDFS, S3 or GCS.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame

from cohortlens.llm.crc32c import crc32c
from cohortlens.llm.words import SLICE_BYTES, slices
from cohortlens.session import checkpoint
from cohortlens.sources.files import Folder

BatchConverter = Callable[[pa.RecordBatch], pa.RecordBatch]

WRITE_BYTES = 12 * 2**20

_LENGTH_BYTES, _CHECKSUM_BYTES = 8, 4
# TFRecord adds this to the rotated CRC so that checksums stay reliable for data that itself contains CRCs.
_MASK_DELTA = 0xA282EAD8


def shard_name(shard: int) -> str:
    return f"part-{shard:08d}.tfrecord"


def frame_records(payloads: Sequence[bytes]) -> list[bytes]:
    """Wrap each payload in TFRecord framing."""
    lengths = [len(payload).to_bytes(_LENGTH_BYTES, "little") for payload in payloads]
    checksums = crc32c([*lengths, *payloads])
    checksums = ((checksums >> 15) | (checksums << 17)) + np.uint32(_MASK_DELTA)
    masked = [
        checksum.to_bytes(_CHECKSUM_BYTES, "little") for checksum in checksums.tolist()
    ]
    return list(map(b"".join, zip(lengths, masked, payloads, masked[len(payloads) :])))


def write_records(
    df: DataFrame,
    folder: str,
    serializer_factory: Callable[[], BatchConverter],
    metadata_schema: str,
) -> DataFrame:
    """Write each partition to one record file in a new folder, preserving row order.

    ``serializer_factory`` is called once per file and returns a function that converts rows to a ``payload`` and the
    columns in ``metadata_schema`` (DDL). Returns the offset index: those columns plus each record's ``shard``,
    ``offset`` and ``length``. Files are renamed into place only when complete, so task retries don't duplicate records.
    """
    if Folder(df.sparkSession, folder).exists():
        raise FileExistsError(f"{folder} exists already; records go to a new folder")
    uri = _to_arrow_uri(folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (chunk for batch in batches for chunk in slices(batch, WRITE_BYTES))
        if (first_chunk := next(chunks, None)) is None:
            return
        (fs, path), shard, bytes_written = (
            FileSystem.from_uri(uri),
            TaskContext.get().partitionId(),
            0,
        )
        fs.create_dir(path)
        temp_path = f"{path}/.draft-{uuid.uuid4().hex}"
        with fs.open_output_stream(temp_path) as stream:
            for chunk in map(serializer_factory(), chain([first_chunk], chunks)):
                records = frame_records(chunk["payload"].to_pylist())
                offsets = np.cumsum([bytes_written, *map(len, records)])
                bytes_written += stream.write(b"".join(records))
                locations = {
                    "shard": np.full(len(chunk), shard, np.int32),
                    "offset": offsets[:-1],
                    "length": np.diff(offsets),
                }
                metadata = chunk.drop_columns("payload")
                yield pa.record_batch(
                    [*metadata.columns, *locations.values()],
                    [*metadata.schema.names, *locations],
                )
        fs.move(temp_path, f"{path}/{shard_name(shard)}")

    return checkpoint(
        df.mapInArrow(
            write_partition,
            f"{metadata_schema}, shard int, offset bigint, length bigint",
        )
    )


def read_records(
    index: DataFrame, folder: str, parse: BatchConverter, output_schema: str
) -> DataFrame:
    """Fetch the ``payload`` for any subset of offset index rows and pass the rows to ``parse`` in order.

    Corrupt records raise an error.
    """
    uri = _to_arrow_uri(folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = FileSystem.from_uri(uri)
        for batch in batches:
            for row_indices in _split_on_key_change(
                np.arange(len(batch)),
                np.cumsum(batch["length"].to_numpy()) // SLICE_BYTES,
            ):
                chunk = batch.take(row_indices)
                yield parse(
                    chunk.append_column("payload", _fetch_payloads(fs, path, chunk))
                )

    return index.mapInArrow(read_partition, output_schema)


def _fetch_payloads(fs: FileSystem, path: str, index: pa.RecordBatch) -> pa.Array:
    """Read and verify payloads, opening each file once and fetching contiguous records in a single request."""
    shard, offset, length = (
        index[name].to_numpy() for name in ("shard", "offset", "length")
    )
    records = [b""] * len(index)
    read_order = np.lexsort((offset, shard))
    for shard_rows in _split_on_key_change(read_order, shard[read_order]):
        with fs.open_input_file(f"{path}/{shard_name(shard[shard_rows[0]])}") as file:
            bytes_skipped = (
                offset[shard_rows] + length[shard_rows] - np.cumsum(length[shard_rows])
            )
            for contiguous_rows in _split_on_key_change(shard_rows, bytes_skipped):
                reader = pa.BufferReader(
                    file.read_at(
                        length[contiguous_rows].sum(), offset[contiguous_rows[0]]
                    )
                )
                for row in contiguous_rows:
                    records[row] = reader.read(length[row])
    payloads = [
        record[_LENGTH_BYTES + _CHECKSUM_BYTES : -_CHECKSUM_BYTES] for record in records
    ]
    for row, expected_record in enumerate(frame_records(payloads)):
        if records[row] != expected_record:
            raise ValueError(
                f"The record at byte {offset[row]} of {path}/{shard_name(shard[row])} is damaged"
            )
    return pa.array(payloads, pa.binary())


def _split_on_key_change(row_indices: np.ndarray, keys: np.ndarray) -> list[np.ndarray]:
    """Split ``row_indices`` into runs of consecutive equal keys."""
    return (
        np.split(row_indices, np.flatnonzero(np.diff(keys)) + 1)
        if len(row_indices)
        else []
    )


def _to_arrow_uri(folder: str) -> str:
    """Convert a Hadoop path to a URI or absolute path that ``pyarrow.fs`` accepts."""
    return re.sub("^s3a:", "s3:", folder) if ":/" in folder else os.path.abspath(folder)
