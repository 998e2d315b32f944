"""Reading the collection's tables and pinning intermediate ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.session import fresh_dir

# Java pattern of the characters that separate words; every other character belongs to a word.
SPACES = r"[\x20\x09-\x0D]+"
WORDS = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def pin(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    The result no longer depends on earlier tasks or executors, and its size is
    known to the optimizer, which broadcasts it only when it is small.
    """
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def id_remainder(column: str, divisor: int) -> Column:
    """CRC-32 of the id written as text, modulo ``divisor``: a fold that reruns repeat."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % divisor
