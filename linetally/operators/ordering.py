"""Global order, per-shard order and top-k.

Position numbers (``seq``) are computed without a single-partition window:
the data is range-partitioned and sorted once, written with its partition and
row tags to pin the order, and a per-partition row count (one row per
partition) supplies each partition's starting offset.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linetally.session import fresh_dir

# Shuffled data that adaptive execution puts together for one task; compressed text grows about tenfold in memory.
TASK_SIZE = "8m"


@contextmanager
def small_tasks(spark: SparkSession) -> Iterator[None]:
    """What runs inside gets at most ``TASK_SIZE`` of shuffled data a task, where there are partitions enough.

    Joins, de-duplication and sorts may follow each other in one task and each hold its rows in memory.
    """
    key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(key)
    spark.conf.set(key, TASK_SIZE)
    try:
        yield
    finally:
        spark.conf.set(key, before)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def with_sequence(df: DataFrame, order: list[Column | str], seq: str = "seq",
                  group: list[str] | None = None) -> DataFrame:
    """Sort ``df`` and add ``seq``, the 1-based position in that order.

    With ``group`` the position restarts for every group value (the groups
    are the leading sort keys).  The rows come back in no particular order;
    ``seq`` tells it.
    """
    group = group or []
    spark = df.sparkSession
    keys = [_col(g) for g in group] + [_col(o) for o in order]
    # The sorted rows and their (partition, row) tags are written once as a
    # table in the shared folder: range bounds sampled from shuffled input
    # are not reproducible, so a recomputation could place rows differently.
    # Reading the table back, the per-partition counts touch two columns only.
    pinned = fresh_dir(spark, "ordered")
    with small_tasks(spark):
        (df.orderBy(*keys)
         .withColumn("_part", F.spark_partition_id())
         .withColumn("_row", F.monotonically_increasing_id())
         .write.parquet(pinned))
    tagged = spark.read.parquet(pinned)
    per_part = tagged.groupBy("_part", *group).agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first"))
    before = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per (partition, group): bounded by the partition count, safe to broadcast.
    offsets = per_part.select("_part", *group, "_first",
                              F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    joined = tagged.join(F.broadcast(offsets), ["_part", *group])
    return joined.withColumn(seq, (F.col("_offset") + F.col("_row") - F.col("_first") + 1).cast("bigint")) \
        .drop("_part", "_row", "_first", "_offset")


def top_k(df: DataFrame, k: int, order: list[Column | str], rank: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with their 1-based ``rank``.

    ``orderBy().limit()`` plans as a per-partition top-k followed by a merge
    of at most ``k`` rows per partition; the rank window then sees ``k`` rows.
    """
    cols = [_col(o) for o in order]
    top = df.orderBy(*cols).limit(k)
    return top.withColumn(rank, F.row_number().over(Window.orderBy(*cols)).cast("int"))


def sorted_per_shard(df: DataFrame, shard: str, order: list[Column | str]) -> DataFrame:
    """Rows grouped by shard and sorted by ``order`` inside each task.

    Needs no shuffle: the partitioned writer keeps each task's row order, so
    every output file of a shard is sorted.
    """
    return df.sortWithinPartitions(_col(shard), *[_col(o) for o in order])
