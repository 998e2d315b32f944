"""Keyed result tables maintained by streaming jobs.

A keyed table is a folder with a log of changes: one sub-folder per micro-batch
(``batch=<id>``) holding the rows whose value changed in that batch.  Writing
a batch replaces its sub-folder, so a batch that is replayed after a failure
writes the same rows again (exactly-once).  Reading takes, for every key, the
row of the highest batch.

From time to time the log is compacted into a snapshot of one row per key,
``upto=<id>``, which takes the place of all batches up to that one.  It appears
by a rename, so readers see either the old or the new version as a whole, and
a compaction that fails leaves the table as it was.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COMPACT_EVERY = 50           # batches; the log never holds more changes than these


def _fs(spark: SparkSession, path: str):
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath, jpath.getFileSystem(spark._jsc.hadoopConfiguration())


def write_batch(batch: DataFrame, batch_id: int, path: str) -> None:
    """Replace the rows of micro-batch ``batch_id`` in the table at ``path``."""
    batch.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")


def _parts(spark: SparkSession, path: str) -> tuple[int | None, list[int]]:
    """The last batch of the newest snapshot, if there is one, and the batches after it."""
    folder, fs = _fs(spark, path)
    names = [status.getPath().getName() for status in fs.listStatus(folder)] if fs.exists(folder) else []
    numbers = lambda kind: sorted(int(name[len(kind):]) for name in names if name.startswith(kind))
    snapshot = max(numbers("upto="), default=None)
    return snapshot, [number for number in numbers("batch=") if snapshot is None or number > snapshot]


def _changes(spark: SparkSession, path: str) -> DataFrame | None:
    """Rows of the snapshot and the later batches with their ``batch``; None before the first."""
    snapshot, batches = _parts(spark, path)
    log = spark.read.option("basePath", path).parquet(*[f"{path}/batch={number}" for number in batches]) if batches else None
    if snapshot is None:
        return log
    merged = spark.read.parquet(f"{path}/upto={snapshot}").withColumn("batch", F.lit(snapshot))
    return merged.unionByName(log) if batches else merged


def _latest(changes: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    newest = F.max_by(F.struct(*values), F.col("batch")).alias("_v")
    latest = changes.groupBy(*keys).agg(newest)
    return latest.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def read_keyed(spark: SparkSession, path: str, keys: list[str], values: list[str],
               schema: str | None = None) -> DataFrame:
    """Current content: for every key, the values written by the latest batch.

    A table no batch has written to yet reads as empty (with ``schema``, a
    DDL string of the key and value columns, when given).
    """
    changes = _changes(spark, path)
    if changes is None:
        ddl = schema or ", ".join(f"`{c}` string" for c in [*keys, *values])
        return spark.createDataFrame([], ddl)
    return _latest(changes, keys, values)


def compact(spark: SparkSession, path: str, keys: list[str]) -> int | None:
    """Merge all changes so far into a snapshot and return its last batch; None if nothing is new.

    Call it from the job that writes the table, between two batches.
    """
    _, batches = _parts(spark, path)
    if not batches:
        return None
    changes = _changes(spark, path)
    staging, fs = _fs(spark, f"{path}/_compacting-{uuid.uuid4().hex[:12]}")
    target, _ = _fs(spark, f"{path}/upto={batches[-1]}")
    try:
        _latest(changes, keys, [c for c in changes.columns if c not in (*keys, "batch")]).write.parquet(staging.toString())
        if not fs.rename(staging, target):
            raise OSError(f"could not move the snapshot into place: {target}")
    finally:
        if fs.exists(staging):
            fs.delete(staging, True)
    return batches[-1]


class KeyedSink:
    """Writes each micro-batch to a keyed table and compacts the table after every ``every`` batches.

    Folders that a snapshot replaced are deleted at the next compaction, so that readers that started
    earlier can finish. Only folders that this sink wrote itself are deleted: those of earlier runs stay
    in place, unread, until they are cleaned up by hand.
    """

    def __init__(self, path: str, keys: list[str], every: int | None = None):
        self.path, self.keys, self.every = path, keys, every or COMPACT_EVERY
        self.written: set[str] = set()
        self.replaced: set[str] = set()

    def write(self, batch: DataFrame, number: int) -> None:
        write_batch(batch, number, self.path)
        self.written.add(f"{self.path}/batch={number}")
        if (number + 1) % self.every == 0:
            self._compact(batch.sparkSession)

    def _compact(self, spark: SparkSession) -> None:
        last = compact(spark, self.path, self.keys)
        if last is None:
            return
        for folder in self.replaced:
            jpath, fs = _fs(spark, folder)
            fs.delete(jpath, True)
        self.replaced, self.written = self.written, {f"{self.path}/upto={last}"}
