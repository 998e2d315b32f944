"""Build small landed tables inside tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampType

LANDED_SCHEMA = StructType([
    StructField("line_id", LongType()),
    StructField("file_path", StringType()),
    StructField("line_no", IntegerType()),
    StructField("written_at", TimestampType()),
    StructField("landed_at", TimestampType()),
    StructField("line", StringType()),
])

T0 = dt.datetime(2026, 3, 2, 10, 0, 0)


def landed(spark: SparkSession, lines: list, file_path: str = "landing/t/2026-03-02/f0.txt",
           written_at: dt.datetime | None = T0, landed_at: dt.datetime = T0, first_id: int = 1) -> DataFrame:
    """One landed row per line (None is an undecodable line)."""
    rows = [(first_id + i, file_path, i + 1, written_at, landed_at, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, LANDED_SCHEMA)


def rows(df: DataFrame, *cols: str) -> list[tuple]:
    cols = cols or tuple(df.columns)
    return sorted(tuple(r[c] for c in cols) for r in df.collect())
