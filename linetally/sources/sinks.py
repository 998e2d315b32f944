"""Text writers with all-or-nothing output.

Every writer refuses a target folder that already exists, writes into a
hidden staging folder beside it and renames that folder into place only after
Spark's job commit succeeded.  A failed run removes its own staging folder, so
the target never appears half written and a rerun starts clean.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _fs_path(spark, path: str):
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath, jpath.getFileSystem(spark._jsc.hadoopConfiguration())


def publish(df: DataFrame, path: str, write: Callable[[DataFrame, str], None]) -> str:
    """Run ``write(df, staging)`` and rename staging to ``path``.

    The rename is atomic on HDFS and local disks; object stores copy file by file.
    Raises ``FileExistsError`` before doing any work if ``path`` exists.
    """
    spark = df.sparkSession
    target, fs = _fs_path(spark, path)
    if fs.exists(target):
        raise FileExistsError(f"output folder already exists: {path}")
    parent = target.getParent()
    staging = spark._jvm.org.apache.hadoop.fs.Path(parent, f"_staging-{target.getName()}-{uuid.uuid4().hex[:12]}")
    try:
        write(df, staging.toString())
        if fs.exists(target):
            raise FileExistsError(f"output folder appeared while writing: {path}")
        if not fs.rename(staging, target):
            raise OSError(f"could not move output into place: {path}")
    except BaseException:
        if fs.exists(staging):
            fs.delete(staging, True)
        raise
    return path


def tsv_line(*cols: Column | str) -> Column:
    """Join columns with TAB; NULL becomes the empty field (never shifts fields)."""
    parts = [F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit("")) for c in cols]
    return F.concat_ws("\t", *parts)


def strict_tsv_line(*cols: Column | str) -> Column:
    """Like :func:`tsv_line` but fails the job if a value holds LF or CR, so the
    output can always be split back into the same fields."""
    checked = []
    for c in cols:
        col = (F.col(c) if isinstance(c, str) else c).cast("string")
        checked.append(F.when(col.rlike("[\r\n]"),
                              F.raise_error(F.lit("value holds a line break; strict TSV cannot encode it")))
                       .otherwise(col))
    return tsv_line(*checked)


def write_lines(df: DataFrame, path: str, line: Column, order: list[Column | str] | None = None,
                compression: str | None = None) -> str:
    """Write one text line per row, optionally in a global order.

    With ``order`` the rows are range-partitioned and sorted, so part files
    are in order and each is sorted: reading them in name order gives the
    global order.
    """
    out = df.orderBy(*order) if order else df

    def write(frame: DataFrame, target: str) -> None:
        writer = frame.select(line.alias("value")).write.mode("errorifexists")
        if compression:
            writer = writer.option("compression", compression)
        writer.text(target)

    return publish(out, path, write)


def write_tsv(df: DataFrame, path: str, columns: list[str] | None = None,
              order: list[Column | str] | None = None, strict: bool = False,
              compression: str | None = None) -> str:
    """Write ``columns`` as unquoted TAB-separated lines."""
    columns = columns or df.columns
    line = strict_tsv_line(*columns) if strict else tsv_line(*columns)
    return write_lines(df, path, line, order=order, compression=compression)


def write_compressed(df: DataFrame, path: str, columns: list[str] | None = None,
                     order: list[Column | str] | None = None, codec: str = "bzip2") -> str:
    """:func:`write_tsv` through a compression codec (bzip2, gzip, ...)."""
    return write_tsv(df, path, columns, order=order, compression=codec)


def write_routed(df: DataFrame, path: str, predicate: Column, key: list[Column | str],
                 columns: list[str] | None = None) -> str:
    """Rows matching ``predicate`` go to ``shard=0/``, all others (NULL
    included) to ``shard=1/``; each output file is sorted by ``key``.

    No shuffle: rows are sorted inside their tasks and each task writes one
    sorted file per shard it holds.
    """
    columns = columns or df.columns
    shard = F.when(F.coalesce(predicate, F.lit(False)), F.lit(0)).otherwise(F.lit(1)).cast("int")
    rows = df.withColumn("shard", shard).sortWithinPartitions("shard", *key)
    return write_partitioned_lines(rows, path, "shard", tsv_line(*columns))


def write_sharded(df: DataFrame, path: str, shard: Column, order: list[Column | str], shards: int,
                  columns: list[str] | None = None, one_file_per_shard: bool = True) -> str:
    """Rows under ``shard=<k>/`` for each shard, sorted by ``order``.

    With ``one_file_per_shard`` one task sorts and writes each shard, all in a
    single job.  For shards too large for a task, the rows are range-partitioned
    instead: a shard becomes several sorted files whose name order is its order.
    """
    columns = columns or df.columns
    rows = df.withColumn("shard", F.pmod(shard, F.lit(shards)).cast("int"))
    if one_file_per_shard:
        rows = rows.repartitionById(shards, F.col("shard")).sortWithinPartitions("shard", *order)
    else:
        rows = rows.orderBy("shard", *order)
    return write_partitioned_lines(rows, path, "shard", tsv_line(*columns))


def write_partitioned_lines(df: DataFrame, path: str, partition_col: str, line: Column) -> str:
    """Write text lines into one folder per value of ``partition_col``.

    The row order inside each task is kept, so callers sort within partitions
    by ``partition_col`` first and then by their own keys.
    """
    def write(frame: DataFrame, target: str) -> None:
        (frame.select(F.col(partition_col), line.alias("value"))
         .write.mode("errorifexists").partitionBy(partition_col).text(target))

    return publish(df, path, write)


def read_back_tsv(spark, path: str, names: list[str], types: dict[str, str] | None = None,
                  partition_col: str | None = None) -> DataFrame:
    """Read TAB-separated lines written by this module back into columns.

    Lines are split on LF only, so a CR inside a value survives.  The last
    field is taken from the last TAB, which lets the first field hold TABs.
    """
    raw = spark.read.option("lineSep", "\n").text(path)
    types = types or {}
    if len(names) == 2:
        value = F.col("value")
        pos = F.length(value) - F.locate("\t", F.reverse(value)) + 1
        first = F.substring(value, F.lit(1), pos - 1)
        second = F.substring(value, pos + 1, F.length(value))
        cols = [first.alias(names[0]), second.alias(names[1])]
    else:
        parts = F.split(F.col("value"), "\t", -1)
        cols = [F.get(parts, i).alias(n) for i, n in enumerate(names)]
    out = raw.select(*([F.col(partition_col)] if partition_col else []), *cols)
    for name, typ in types.items():
        out = out.withColumn(name, F.col(name).cast(typ))
    return out
