"""RDDs of row blocks stored as NumPy arrays, for workloads that scan the same rows many times."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark import RDD, Broadcast, SparkContext, StorageLevel, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# The JVM already holds the blocks as bytes; a serialized level would compress them and decompress them on every scan.
BLOCK_STORAGE = StorageLevel.MEMORY_AND_DISK_DESER
FULL_BLOCK_ROWS = 300_000


def broadcast(sc: SparkContext, value: object) -> Broadcast:
    """Broadcast a value along with its class definitions, since executors may not have this package installed."""
    return sc.broadcast(cloudpickle.dumps(value))


def get_broadcast_value(broadcast_var: Broadcast) -> Any:
    """Deserialize the value of a variable created by ``broadcast``."""
    return cloudpickle.loads(broadcast_var.value)


def to_blocks(
    df: DataFrame,
    convert: Callable[[pa.RecordBatch], object],
    n_rows: int = FULL_BLOCK_ROWS,
) -> RDD:
    """Apply ``convert`` to each block. A block ends with its partition, or with the batch that reaches ``n_rows``."""

    def serialize_block(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        (block,) = pa.Table.from_batches(batches).combine_chunks().to_batches()
        return pa.record_batch({"block": [cloudpickle.dumps(convert(block))]})

    def serialize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in filter(len, batches):
            buffer.append(batch)
            if sum(map(len, buffer)) >= n_rows:
                yield serialize_block(buffer)
                buffer = []
        if buffer:
            yield serialize_block(buffer)

    return df.mapInArrow(serialize_partition, "block binary").rdd.map(
        lambda row: cloudpickle.loads(row.block)
    )


def from_blocks(
    spark: SparkSession,
    blocks: RDD,
    convert: Callable[..., pa.Table],
    schema: StructType,
) -> DataFrame:
    """Build a DataFrame from an RDD of blocks, using ``convert`` to turn each block into an Arrow table."""

    def deserialize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch["block"]:
                yield from convert(cloudpickle.loads(block.as_py())).to_batches()

    serialized = spark.createDataFrame(
        blocks.map(lambda block: (cloudpickle.dumps(block),)), "block binary"
    )
    return serialized.mapInArrow(deserialize_partition, schema)
