"""Helpers for running checkpointed streaming queries that can be stopped and resumed."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from cohortlens.operators.ordering import newest
from cohortlens.schema import TABLE_SCHEMAS
from cohortlens.session import unless_set
from cohortlens.sources.store import Table

BYTES_PER_TASK = 256 * 2**20
MIN_CLUSTER_TASKS = 200
# By default Spark skips files whose modification time is more than a week older than the latest file's.
UNLIMITED_FILE_AGE = "36500d"

# Applied unless the session overrides them. State is never evicted, so it must stay off the JVM heap.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class Pace:
    """Trigger and batch size settings. A stream stops once caught up, unless ``every`` sets a trigger interval."""

    files_per_batch: int | None = None
    every: str | None = None

    def reader(self, spark: SparkSession) -> DataStreamReader:
        """Return a stream reader with a bounded batch size, so that progress through a backlog survives a restart."""
        reader = spark.readStream.option("maxFileAge", UNLIMITED_FILE_AGE)
        if self.files_per_batch:
            return reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader.option(
            "maxBytesPerTrigger", BYTES_PER_TASK * _tasks_per_batch(spark)
        )

    def table(self, spark: SparkSession, data_dir: str, name: str) -> DataFrame:
        """Read a table's files as a stream, using its declared schema."""
        # The braces make the path a glob. Unlike a plain path, a glob may match a single file too.
        return (
            self.reader(spark)
            .schema(TABLE_SCHEMAS[name])
            .parquet(f"{data_dir}/{{{name}}}.parquet")
        )

    def run(
        self, spark: SparkSession, writer: DataStreamWriter, checkpoint_dir: str
    ) -> None:
        """Start a streaming query and block until it terminates."""
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        with unless_set(
            spark,
            {
                **STATE_DEFAULTS,
                "spark.sql.shuffle.partitions": str(_tasks_per_batch(spark)),
            },
        ):
            query = (
                writer.option("checkpointLocation", checkpoint_dir)
                .trigger(**trigger)
                .start()
            )
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def keep_table(
        self,
        stream: DataFrame,
        table: Table,
        on_batch: Callable[[DataFrame, int], object],
        mode: str = "append",
    ) -> DataFrame:
        """Pass each micro-batch to ``on_batch``, which updates ``table``, and return the table's contents.

        A batch is replayed if the query stops while processing it. If there is no input, ``on_batch`` is called
        with an empty batch so that the table is still created.
        """
        self.run(
            table.spark,
            stream.writeStream.outputMode(mode).foreachBatch(on_batch),
            f"{table.path}/_checkpoint",
        )
        if not table.exists():
            on_batch(table.spark.createDataFrame([], stream.schema), -1)
        return table.read()

    def keep_aggregate(
        self, aggregate: DataFrame, keys: Sequence[str], path: str
    ) -> DataFrame:
        """Upsert a streaming aggregate's changed rows into the table at ``path`` and return the table's contents."""
        table = Table(
            aggregate.sparkSession,
            path,
            merge=partial(newest, keys=keys, version=["batch_id"]),
        )

        def upsert(batch: DataFrame, batch_id: int) -> None:
            table.append(
                batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")), batch_id
            )

        return self.keep_table(aggregate, table, upsert, mode="update").drop("batch_id")


AVAILABLE_NOW = Pace()


def _tasks_per_batch(spark: SparkSession) -> int:
    """Return one task per core, with a minimum on clusters: they may scale up, but state partitions are fixed."""
    context = spark.sparkContext
    return max(
        context.defaultParallelism,
        1 if context.master.startswith("local") else MIN_CLUSTER_TASKS,
    )
