"""Audits of the landing process itself: late files and replayed lines."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.sources.landed import LANDED_TABLES, TIMED_TABLES, read_table

LATE_AFTER_SECONDS = 3600

LATE_FILE_REPORT_SQL = " UNION ALL ".join(
    f"""SELECT DISTINCT '{t}' AS table_name, file_path, written_at, landed_at,
  CAST(floor((epoch_us(landed_at) - epoch_us(written_at)) / 1000000) AS BIGINT) AS delay_seconds
FROM {t} WHERE written_at IS NOT NULL AND epoch_us(landed_at) - epoch_us(written_at) > {LATE_AFTER_SECONDS * 1_000_000}"""
    for t in TIMED_TABLES)
REPLAYED_LINES_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, line_id, count(*) AS copies FROM {t} GROUP BY line_id HAVING count(*) > 1"
    for t in LANDED_TABLES)


FILE_COMPLETENESS_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, file_path, count(*) AS lines, min(line_no) AS first_line_no,
  max(line_no) AS last_line_no,
  (min(line_no) = 1 AND max(line_no) = count(*) AND count(DISTINCT line_no) = count(*)) AS complete
FROM (SELECT DISTINCT line_id, file_path, line_no FROM {t}) GROUP BY file_path"""
    for t in LANDED_TABLES)


def file_completeness_of(df: DataFrame, table_name: str) -> DataFrame:
    """Per landed file: distinct lines, first and last line_no, and whether
    the line numbers run from 1 to the line count without gaps or repeats
    (a file missing lines was only partly landed)."""
    lines = df.select("line_id", "file_path", "line_no").distinct()
    per_number = lines.groupBy("file_path", "line_no").agg(F.count(F.lit(1)).alias("_ids"))
    stats = per_number.groupBy("file_path").agg(
        F.sum("_ids").alias("lines"), F.count(F.lit(1)).alias("_numbers"),
        F.min("line_no").alias("first_line_no"), F.max("line_no").alias("last_line_no"))
    complete = (F.col("first_line_no") == 1) & (F.col("last_line_no") == F.col("lines")) \
        & (F.col("_numbers") == F.col("lines"))
    return stats.select(F.lit(table_name).alias("table_name"), "file_path", "lines", "first_line_no",
                        "last_line_no", complete.alias("complete"))


def late_files(df: DataFrame, table_name: str, late_after_seconds: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Files whose lines landed more than ``late_after_seconds`` after they were
    written.  All lines of a file share both times, so one row per file."""
    delay_us = F.unix_micros("landed_at") - F.unix_micros("written_at")
    late = df.where(F.col("written_at").isNotNull() & (delay_us > F.lit(late_after_seconds * 1_000_000)))
    return late.select("file_path", "written_at", "landed_at").distinct().select(
        F.lit(table_name).alias("table_name"), "file_path", "written_at", "landed_at",
        F.floor((F.unix_micros("landed_at") - F.unix_micros("written_at")) / F.lit(1_000_000))
        .cast("bigint").alias("delay_seconds"))


def replays(df: DataFrame, table_name: str) -> DataFrame:
    """line_ids that landed in more than one row, with their number of rows."""
    counts = df.groupBy("line_id").agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)
    return counts.select(F.lit(table_name).alias("table_name"), "line_id", "copies")


def late_file_report(spark: SparkSession, base: str) -> DataFrame:
    """Files of the five timed tables that landed more than an hour after being written."""
    parts = [late_files(read_table(spark, base, t), t) for t in TIMED_TABLES]
    return reduce(DataFrame.unionByName, parts)


def file_completeness(spark: SparkSession, base: str) -> DataFrame:
    """Landed files of every table with their line count and whether their
    line numbers are complete."""
    parts = [file_completeness_of(read_table(spark, base, t), t) for t in LANDED_TABLES]
    return reduce(DataFrame.unionByName, parts)


def replayed_lines(spark: SparkSession, base: str) -> DataFrame:
    """line_ids that landed in more than one row, per table."""
    parts = [replays(read_table(spark, base, t), t) for t in LANDED_TABLES]
    return reduce(DataFrame.unionByName, parts)
