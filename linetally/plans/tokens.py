"""Comma-token statistics over ``token_lines`` and the token blacklist.

A line splits on ',' with trailing empty tokens dropped: a line of commas has
no token, the empty line has one empty token.  Tokens keep case, padding and
form; the empty token is a token.  Replayed lines count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.operators.counts import count_by, total_sum, truncated_mean
from linetally.operators.ordering import top_k
from linetally.operators.records import drop_keys, keep_keys
from linetally.operators.tokens import classify_tokens, explode_tokens, numeric_tokens
from linetally.plans.common import SPLIT_COMMA_SQL, TOKEN_INPUT_SQL, token_input
from linetally.sources.landed import read_table
from linetally.sources.sinks import read_back_tsv, write_tsv
from linetally.session import fresh_dir

TOKENS_SQL = f"SELECT line_id, file_path, unnest({SPLIT_COMMA_SQL}) AS token FROM ({TOKEN_INPUT_SQL})"
NUMERIC_TOKENS_SQL = f"SELECT file_path, CAST(token AS BIGINT) AS n FROM ({TOKENS_SQL}) WHERE regexp_full_match(token, '[0-9]+')"
TOKEN_CLASSES_SQL = f"""SELECT file_path, CASE WHEN regexp_full_match(token, '[0-9]+') THEN 'numeric'
  WHEN regexp_full_match(token, '[a-zA-Z]+') THEN 'alpha'
  WHEN regexp_full_match(token, '[\\x{{4e00}}-\\x{{9fa5}}]+') THEN 'chinese' END AS token_class
FROM ({TOKENS_SQL})"""
BLACKLIST_SQL = "SELECT DISTINCT line AS key FROM blacklist_lines WHERE line IS NOT NULL"

TOKEN_COUNT_SQL = f"SELECT token, count(*) AS count FROM ({TOKENS_SQL}) GROUP BY token"
TOP_TOKENS_SQL = f"""SELECT CAST(rank AS INTEGER) AS rank, token, count FROM (
  SELECT row_number() OVER (ORDER BY count DESC, token) AS rank, token, count FROM ({TOKEN_COUNT_SQL}))
WHERE rank <= 100"""
TOKEN_COUNT_EXCLUDING_SQL = f"""SELECT token, count(*) AS count FROM ({TOKENS_SQL})
WHERE token NOT IN (SELECT key FROM ({BLACKLIST_SQL})) GROUP BY token"""
BLACKLIST_KEYS_SQL = BLACKLIST_SQL
BLACKLIST_HITS_SQL = f"""SELECT b.key, count(t.token) AS hits
FROM ({BLACKLIST_SQL}) b LEFT JOIN ({TOKENS_SQL}) t ON t.token = b.key GROUP BY b.key"""
NUMERIC_SUM_SQL = f"""SELECT numeric_sum FROM (SELECT CAST(sum(n) AS BIGINT) AS numeric_sum, count(*) AS k
FROM ({NUMERIC_TOKENS_SQL})) WHERE k > 0"""
NUMERIC_AVG_SQL = f"""SELECT numeric_avg FROM (SELECT CAST(sum(n) // count(*) AS BIGINT) AS numeric_avg, count(*) AS k
FROM ({NUMERIC_TOKENS_SQL})) WHERE k > 0"""
NUMERIC_STATS_PER_FILE_SQL = f"""SELECT file_path, count(*) AS n, CAST(sum(n) AS BIGINT) AS numeric_sum,
       CAST(sum(n) // count(*) AS BIGINT) AS numeric_avg
FROM ({NUMERIC_TOKENS_SQL}) GROUP BY file_path"""
TOKEN_CLASS_COUNT_SQL = f"""SELECT token_class, count(*) AS count FROM ({TOKEN_CLASSES_SQL})
WHERE token_class IS NOT NULL GROUP BY token_class"""
TOKEN_CLASS_PER_FILE_SQL = f"""SELECT file_path, token_class, count(*) AS count FROM ({TOKEN_CLASSES_SQL})
WHERE token_class IS NOT NULL GROUP BY file_path, token_class"""


def count_tokens(tokens: DataFrame) -> DataFrame:
    """``token, count`` over the de-duplicated token lines."""
    return count_by(explode_tokens(token_input(tokens)), "token")


def blacklist_entries(blacklist: DataFrame) -> DataFrame:
    """Distinct whole blacklist lines (untrimmed; the blank line is '')."""
    return blacklist.where(F.col("line").isNotNull()).select(F.col("line").alias("key")).distinct()


def count_tokens_excluding(tokens: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Token counts without tokens equal to a blacklist entry.

    The blacklist is anti-joined after the token counts are aggregated, so the
    join sees one row per distinct token and a hot token is never a hot key.
    """
    return drop_keys(count_tokens(tokens), blacklist_entries(blacklist), "token")


def count_blacklist_hits(tokens: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Per blacklist entry, the token occurrences it removes (0 if none)."""
    entries = blacklist_entries(blacklist)
    hit = keep_keys(count_tokens(tokens), entries, "token")
    return entries.join(hit.withColumnRenamed("token", "key"), "key", "left") \
        .select("key", F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("hits"))


def sum_numeric(tokens: DataFrame) -> DataFrame:
    """One row ``numeric_sum`` (no row for no numeric token)."""
    return total_sum(numeric_tokens(token_input(tokens)), "n", "numeric_sum")


def mean_numeric(tokens: DataFrame) -> DataFrame:
    """One row ``numeric_avg`` = floor(sum / count) (no row for no numeric token)."""
    return truncated_mean(numeric_tokens(token_input(tokens)), "n", "numeric_avg")


def numeric_stats_by_file(tokens: DataFrame) -> DataFrame:
    """``file_path, n, numeric_sum, numeric_avg`` for files with numeric tokens."""
    numbers = numeric_tokens(token_input(tokens, "file_path"), keep=("file_path",))
    return numbers.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("n"), F.sum("n").alias("numeric_sum")
    ).select("file_path", "n", "numeric_sum", F.expr("numeric_sum div n").alias("numeric_avg"))


def count_token_classes(tokens: DataFrame) -> DataFrame:
    """``token_class, count`` over the de-duplicated token lines."""
    return count_by(classify_tokens(token_input(tokens)), "token_class")


def count_token_classes_by_file(tokens: DataFrame) -> DataFrame:
    """``file_path, token_class, count``."""
    return count_by(classify_tokens(token_input(tokens, "file_path"), keep=("file_path",)), "file_path", "token_class")


def write_token_count(tokens: DataFrame, output: str, codec: str | None = None) -> str:
    """Write 'token TAB count' lines in token order, optionally compressed."""
    return write_tsv(count_tokens(tokens), output, ["token", "count"], order=["token"], compression=codec)


def token_count(spark: SparkSession, base: str) -> DataFrame:
    """Frequency of every comma token of the token lines."""
    return count_tokens(read_table(spark, base, "token_lines"))


def top_tokens(spark: SparkSession, base: str) -> DataFrame:
    """The 100 most frequent comma tokens, ties by token (UTF-8 byte order)."""
    counts = count_tokens(read_table(spark, base, "token_lines"))
    return top_k(counts, 100, [F.col("count").desc(), F.col("token")]).select("rank", "token", "count")


def token_count_excluding(spark: SparkSession, base: str) -> DataFrame:
    """Comma-token frequencies without tokens equal to a blacklist entry."""
    return count_tokens_excluding(read_table(spark, base, "token_lines"), read_table(spark, base, "blacklist_lines"))


def blacklist_keys(spark: SparkSession, base: str) -> DataFrame:
    """Distinct whole blacklist lines (the blank line is the key '')."""
    return blacklist_entries(read_table(spark, base, "blacklist_lines"))


def blacklist_hits(spark: SparkSession, base: str) -> DataFrame:
    """Token occurrences removed by each blacklist entry (0 when none)."""
    return count_blacklist_hits(read_table(spark, base, "token_lines"), read_table(spark, base, "blacklist_lines"))


def numeric_sum(spark: SparkSession, base: str) -> DataFrame:
    """Exact 64-bit sum of all all-digit tokens; no row when there are none."""
    return sum_numeric(read_table(spark, base, "token_lines"))


def numeric_avg(spark: SparkSession, base: str) -> DataFrame:
    """Truncated mean of all all-digit tokens; no row when there are none."""
    return mean_numeric(read_table(spark, base, "token_lines"))


def numeric_stats_per_file(spark: SparkSession, base: str) -> DataFrame:
    """Count, sum and truncated mean of all-digit tokens per token file."""
    return numeric_stats_by_file(read_table(spark, base, "token_lines"))


def token_class_count(spark: SparkSession, base: str) -> DataFrame:
    """Numeric, alphabetic and Chinese token occurrences (classes that occur)."""
    return count_token_classes(read_table(spark, base, "token_lines"))


def token_class_per_file(spark: SparkSession, base: str) -> DataFrame:
    """Numeric, alphabetic and Chinese token occurrences per token file."""
    return count_token_classes_by_file(read_table(spark, base, "token_lines"))


def token_count_compressed(spark: SparkSession, base: str, codec: str = "bzip2") -> DataFrame:
    """Token counts written as compressed 'token TAB count' text and read back."""
    out = write_token_count(read_table(spark, base, "token_lines"), fresh_dir(spark, "token-count"), codec)
    return read_back_tsv(spark, out, ["token", "count"], {"count": "bigint"})
