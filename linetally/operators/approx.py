"""Bounded-memory summaries: distinct-count sketches, heavy hitters, quantiles,
and deterministic Bernoulli sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def distinct_estimate(col: str, lg_k: int = 16) -> Column:
    """HyperLogLog sketch estimate of the distinct values of ``col``.

    The sketch has 2^lg_k buckets (relative standard error about
    1.04 / 2^(lg_k/2): 0.4 % at 16, 0.8 % at 14) and merges across tasks as a
    compact object, so partial aggregation stays cheap at any precision.
    The sketch itself ignores empty strings, so values get a prefix.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("="), F.col(col).cast("string")), lg_k)).cast("double")


def approx_distinct(df: DataFrame, col: str, lg_k: int = 16, name: str = "approx_distinct") -> DataFrame:
    """One row: the sketch estimate of the distinct values of ``col``."""
    return df.agg(distinct_estimate(col, lg_k).alias(name))


def approx_median(df: DataFrame, keys: list[str], col: str, accuracy: int = 10_000) -> DataFrame:
    """Exact row count and an approximate median per key (Greenwald-Khanna
    sketch, rank error about n / accuracy)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"),
                                 F.percentile_approx(col, 0.5, accuracy).alias("median"))


def bernoulli_keep(key: Column, fraction: float, seed: int = 17) -> Column:
    """Keep a row with probability ``fraction`` decided by a hash of ``key``.

    The decision depends only on the key and the seed, so copies of a row and
    re-executed tasks always decide alike.
    """
    buckets = 1_000_000
    return F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(buckets)) < F.lit(int(round(fraction * buckets)))


def heavy_hitters(words: DataFrame, col: str = "token", k: int = 2000, tracked: int = 12_288) -> DataFrame:
    """At most ``k`` of the most frequent values of ``col``, from a sketch with ``tracked`` counters.

    Returns ``token, est_count, total``, where ``total`` is the number N of values.  An estimate is off
    by at most 3.5 N / ``tracked``, and so a value that is more frequent than that is not missed.
    """
    top = F.expr(f"approx_top_k(`{col}`, {k}, {tracked})")
    return (words.agg(top.alias("top"), F.count(col).alias("total"))
            .select(F.explode("top").alias("found"), "total")
            .select(F.col("found.item").alias("token"), F.col("found.count").alias("est_count"), "total"))
