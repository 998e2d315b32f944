"""Counting and scalar aggregates (all combine map-side before the shuffle)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def count_by(df: DataFrame, *keys: str, name: str = "count") -> DataFrame:
    """Occurrences per key combination (``name bigint``)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def distinct_count_by(df: DataFrame, keys: list[str], of: str, name: str) -> DataFrame:
    """Number of distinct ``of`` values per key, in two combinable steps."""
    return df.select(*keys, of).distinct().groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def total_sum(df: DataFrame, col: str = "n", name: str = "numeric_sum") -> DataFrame:
    """One row with the exact 64-bit sum, or no row for empty input."""
    return df.agg(F.sum(col).alias(name)).where(F.col(name).isNotNull())


def truncated_mean(df: DataFrame, col: str = "n", name: str = "numeric_avg") -> DataFrame:
    """One row with floor(sum / count) for non-negative values, no row if empty.

    Sum and count are combined map-side; ``div`` is integer division.
    """
    agg = df.agg(F.sum(col).alias("_s"), F.count(col).alias("_n"))
    return agg.where(F.col("_n") > 0).select(F.expr("_s div _n").alias(name))


def row_count(df: DataFrame, name: str = "line_count") -> DataFrame:
    """One row with the number of rows (0 for empty input)."""
    return df.agg(F.count(F.lit(1)).alias(name))
