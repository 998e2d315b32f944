"""Landed-line tables.

A landed table has one row per line of a text file as it arrived:
``line_id, file_path, line_no, line`` and, for growing tables,
``written_at, landed_at``.  A replayed line lands again with the same
``line_id`` and identical values, so "one row per line_id" removes replays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LANDED_TABLES = ("prose_lines", "token_lines", "blacklist_lines", "student_lines",
                 "location_lines", "score_lines")
TIMED_TABLES = ("prose_lines", "token_lines", "student_lines", "location_lines", "score_lines")


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` under folder ``base``."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` stored as Parquet under folder ``base``."""
    return spark.read.parquet(table_path(base, name))


def once_per_line_id(df: DataFrame, *columns: str) -> DataFrame:
    """Keep one row per ``line_id``.

    Rows with the same line_id are identical copies, so a whole-row
    ``distinct`` over ``line_id`` and ``columns`` is the same as keeping one
    row per id; unlike a first-value pick it runs as a hash aggregate.  Only
    these columns travel through the shuffle, so callers project and compute
    narrow derived columns before calling this.
    """
    cols = ["line_id", *[c for c in columns if c != "line_id"]]
    return df.select(*cols).distinct()


def input_lines(df: DataFrame, *columns: str) -> DataFrame:
    """Non-null lines, one row per line_id, with ``line`` and ``columns``."""
    return once_per_line_id(df.where(F.col("line").isNotNull()), "line", *columns)
