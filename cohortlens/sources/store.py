"""Output tables with atomic writes.

``mode("overwrite")`` deletes before it writes and ``mode("append")`` duplicates rows on a retry. Here each write
goes to its own folder and is visible only once the latest manifest in ``_commits`` lists it, so a job that
fails midway leaves the previous contents readable. Concurrent writers are not supported.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cohortlens.sources.files import Folder

COMPACTION_INTERVAL = 8

_FORMAT_OPTIONS = {
    "parquet": {},
    "csv": {
        "header": True,
        "escape": '"',
        "multiLine": True,
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
}


class _Manifest(NamedTuple):
    """A table snapshot: its data folders with their append counts, its schema and its last micro-batch ID."""

    version: int
    folders: dict[str, int]
    schema: dict | None = None
    batch_id: int | None = None


@dataclass
class Table:
    """A versioned, file-backed table.

    With ``merge`` it is a keyed table: each write has one row per key, and ``merge`` reduces several writes
    to one row per key again. It must give the same result however the writes are grouped.
    """

    spark: SparkSession
    path: str
    merge: Callable[[DataFrame], DataFrame] | None = None
    partition_by: Sequence[str] = ()
    format: str = "parquet"

    def exists(self) -> bool:
        return self.version() > 0

    def version(self) -> int:
        """Return the table version, which is 0 before the first write and increases with every commit."""
        return self._manifest().version

    def folders(self) -> list[str]:
        """Return the current snapshot's data folders. Other data folders are obsolete and can be expired."""
        return [f"{self.path}/{name}" for name in self._manifest().folders]

    def read(self) -> DataFrame:
        manifest = self._manifest()
        if not manifest.version:
            raise FileNotFoundError(f"Nothing has been written to {self.path}")
        return self._read(manifest, list(manifest.folders))

    def replace(self, df: DataFrame) -> Table:
        """Atomically overwrite the table with ``df``, which may be derived from the table's current contents."""
        self._add(df, self._manifest()._replace(folders={}))
        return self

    def append(self, df: DataFrame, batch_id: int | None = None) -> Table:
        """Append rows. A micro-batch that is replayed after a restart is written only once."""
        manifest = self._manifest()
        if batch_id is not None and batch_id == manifest.batch_id:
            # Streaming state advances only when the batch is evaluated, so force it with a no-op write.
            df.write.format("noop").mode("append").save()
        else:
            self._fold(self._add(df, manifest._replace(batch_id=batch_id)))
        return self

    def append_new(self, df: DataFrame, keys: Sequence[str]) -> Table:
        """Append only rows whose keys aren't in the table yet, so that reloading the same input is idempotent."""
        return self.append(
            df.join(self.read(), list(keys), "left_anti").select(df.columns)
            if self.exists()
            else df
        )

    def _fold(self, manifest: _Manifest) -> None:
        """Compact every 8 appends into one folder, every 8 of those into one, and so on, so reads scan few folders."""
        min_appends = min(manifest.folders.values())
        to_compact = [
            name
            for name, n_appends in manifest.folders.items()
            if n_appends == min_appends
        ]
        if len(to_compact) >= COMPACTION_INTERVAL:
            base_manifest = manifest._replace(
                folders={
                    name: n
                    for name, n in manifest.folders.items()
                    if name not in to_compact
                }
            )
            self._fold(
                self._add(
                    self._read(manifest, to_compact),
                    base_manifest,
                    min_appends * COMPACTION_INTERVAL,
                )
            )

    @cached_property
    def _commits(self) -> Folder:
        return Folder(self.spark, f"{self.path}/_commits")

    def _manifest(self) -> _Manifest:
        latest_commit = self._commits.last_name("*.json")
        return (
            _Manifest(**json.loads(self._commits.read_text(latest_commit)))
            if latest_commit
            else _Manifest(0, {})
        )

    def _read(self, manifest: _Manifest, folders: Sequence[str]) -> DataFrame:
        schema = StructType.fromJson(manifest.schema)
        reader = (
            self.spark.read.format(self.format)
            .options(**_FORMAT_OPTIONS[self.format])
            .schema(schema)
        )
        df = reduce(
            DataFrame.unionByName,
            (reader.load(f"{self.path}/{name}") for name in folders),
        )
        if self.partition_by:
            df = df.select(schema.names)
        return self.merge(df) if self.merge and len(folders) > 1 else df

    def _add(
        self, df: DataFrame, base_manifest: _Manifest, n_appends: int = 1
    ) -> _Manifest:
        version = base_manifest.version + 1
        name = f"v{version:06d}-{uuid.uuid4().hex[:8]}"
        writer = df.write.format(self.format).options(**_FORMAT_OPTIONS[self.format])
        writer.partitionBy(*self.partition_by).save(f"{self.path}/{name}")
        manifest = _Manifest(
            version,
            {**base_manifest.folders, name: n_appends},
            df.schema.jsonValue(),
            base_manifest.batch_id,
        )
        self._commits.publish_text(
            f"{version:012d}.json", json.dumps(manifest._asdict())
        )
        return manifest
