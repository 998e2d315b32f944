"""Word, character and line statistics over ``prose_lines``.

Words are maximal runs of characters other than space, TAB, LF, CR and form
feed; they keep case, punctuation and Unicode form.  Replayed lines count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linetally.functions.text import split_words, utc_date
from linetally.operators.approx import approx_distinct, heavy_hitters
from linetally.operators.counts import count_by, row_count
from linetally.operators.ordering import top_k
from linetally.operators.tokens import explode_chars, explode_words
from linetally.plans.common import PROSE_INPUT_SQL, WORDS_SQL, prose_input
from linetally.sources.landed import read_table

WORD_COUNT_SQL = f"""SELECT token, count(*) AS count
FROM (SELECT unnest({WORDS_SQL}) AS token FROM ({PROSE_INPUT_SQL}))
GROUP BY token"""

TOP_WORDS_SQL = f"""SELECT CAST(rank AS INTEGER) AS rank, token, count FROM (
  SELECT row_number() OVER (ORDER BY count DESC, token) AS rank, token, count FROM ({WORD_COUNT_SQL}))
WHERE rank <= 100"""

WORD_COUNT_PER_FILE_SQL = f"""SELECT file_path, token, count(*) AS count
FROM (SELECT file_path, unnest({WORDS_SQL}) AS token FROM ({PROSE_INPUT_SQL}))
GROUP BY file_path, token"""

WORD_COUNT_PER_DAY_SQL = f"""SELECT day, token, count(*) AS count
FROM (SELECT CAST(timezone('UTC', written_at) AS DATE) AS day, unnest({WORDS_SQL}) AS token
      FROM ({PROSE_INPUT_SQL}))
GROUP BY day, token"""

WC_PER_FILE_SQL = f"""SELECT file_path, count(*) AS lines, CAST(sum(len({WORDS_SQL})) AS BIGINT) AS words,
       CAST(sum(length(line)) AS BIGINT) AS chars
FROM ({PROSE_INPUT_SQL}) GROUP BY file_path"""

TOP_WORDS_PER_FILE_SQL = f"""SELECT file_path, CAST(rank AS INTEGER) AS rank, token, count FROM (
  SELECT *, row_number() OVER (PARTITION BY file_path ORDER BY count DESC, token) AS rank FROM ({WORD_COUNT_PER_FILE_SQL}))
WHERE rank <= 10"""

CHAR_COUNT_SQL = f"""SELECT token, count(*) AS count
FROM (SELECT unnest(regexp_extract_all(line, '(?s).')) AS token FROM ({PROSE_INPUT_SQL}))
GROUP BY token"""

DISTINCT_WORD_COUNT_SQL = f"""SELECT count(DISTINCT token) AS distinct_words
FROM (SELECT unnest({WORDS_SQL}) AS token FROM ({PROSE_INPUT_SQL}))"""

WORD_LENGTH_HISTOGRAM_SQL = f"""SELECT file_path, CAST(length(token) AS INTEGER) AS word_length, count(*) AS words
FROM (SELECT file_path, unnest({WORDS_SQL}) AS token FROM ({PROSE_INPUT_SQL}))
GROUP BY 1, 2"""

LINE_COUNT_SQL = "SELECT count(DISTINCT line_id) AS line_count FROM prose_lines WHERE line IS NOT NULL"

LINE_FREQUENCY_SQL = f"SELECT line, count(*) AS count FROM ({PROSE_INPUT_SQL}) GROUP BY line"


def count_words(prose: DataFrame) -> DataFrame:
    """``token, count`` over the de-duplicated prose lines."""
    return count_by(explode_words(prose_input(prose)), "token")


def count_words_per_file(prose: DataFrame) -> DataFrame:
    """``file_path, token, count`` over the de-duplicated prose lines."""
    return count_by(explode_words(prose_input(prose, "file_path"), keep=("file_path",)), "file_path", "token")


def count_words_per_day(prose: DataFrame) -> DataFrame:
    """``day, token, count`` by UTC day of ``written_at``."""
    lines = prose_input(prose, "written_at").withColumn("day", utc_date("written_at"))
    return count_by(explode_words(lines, keep=("day",)), "day", "token")


def file_statistics(prose: DataFrame) -> DataFrame:
    """``file_path, lines, words, chars`` (characters are code points)."""
    # Counting words and characters first keeps the text out of the replay de-duplication.
    counted = prose.where(F.col("line").isNotNull()).select(
        "line_id", "file_path", F.size(split_words("line")).alias("words"), F.length("line").alias("chars")).distinct()
    return counted.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("words").cast("bigint").alias("words"),
        F.sum("chars").cast("bigint").alias("chars"),
    )


def word_lengths_by_file(prose: DataFrame) -> DataFrame:
    """``file_path, word_length, words``: word occurrences per length in code
    points, per file (very long or junk tokens show up in the tail)."""
    words = explode_words(prose_input(prose, "file_path"), keep=("file_path",))
    return count_by(words.withColumn("word_length", F.length("token").cast("int")), "file_path", "word_length",
                    name="words")


def count_chars(prose: DataFrame) -> DataFrame:
    """``token, count`` per code point over the de-duplicated lines."""
    return count_by(explode_chars(prose_input(prose)), "token")


def count_distinct_words(prose: DataFrame) -> DataFrame:
    """Exact distinct words; repeated lines cannot change it, so no de-dup."""
    words = explode_words(prose.where(F.col("line").isNotNull()))
    return words.agg(F.count_distinct("token").alias("distinct_words"))


def count_lines(prose: DataFrame) -> DataFrame:
    """Distinct line_ids with a non-null line; only the ids are shuffled."""
    ids = prose.where(F.col("line").isNotNull()).select("line_id").distinct()
    return row_count(ids, "line_count")


def line_frequencies(prose: DataFrame) -> DataFrame:
    """``line, count`` over the de-duplicated lines."""
    return count_by(prose_input(prose), "line")


def estimate_distinct_words(prose: DataFrame, lg_k: int = 16) -> DataFrame:
    """One row ``distinct_words`` from a HyperLogLog sketch (2^16 buckets)."""
    words = explode_words(prose.where(F.col("line").isNotNull()))
    return approx_distinct(words, "token", lg_k, "distinct_words")


def estimate_top_words(prose: DataFrame, report_share: float = 0.00075) -> DataFrame:
    """Heavy-hitter words with estimated counts from a sketch.

    Estimates are off by less than 0.03 % of all words; words whose estimate
    reaches ``report_share * N`` are reported, so a word at 0.11 % of all words
    is always found and one under 0.04 % never is.
    """
    found = heavy_hitters(explode_words(prose_input(prose)), "token")
    return found.where(F.col("est_count") >= F.col("total") * F.lit(report_share)) \
        .select("token", F.col("est_count").cast("double").alias("est_count"))


def most_frequent_per_file(prose: DataFrame, k: int = 10) -> DataFrame:
    """``file_path, rank, token, count``: each file's ``k`` most frequent words, ties by word."""
    order = Window.partitionBy("file_path").orderBy(F.col("count").desc(), "token")
    return (count_words_per_file(prose).withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k).select("file_path", "rank", "token", "count"))


def word_count(spark: SparkSession, base: str) -> DataFrame:
    """Frequency of every whitespace-separated word."""
    return count_words(read_table(spark, base, "prose_lines"))


def top_words(spark: SparkSession, base: str) -> DataFrame:
    """The 100 most frequent words, ties by word (UTF-8 byte order)."""
    counts = count_words(read_table(spark, base, "prose_lines"))
    return top_k(counts, 100, [F.col("count").desc(), F.col("token")]).select("rank", "token", "count")


def word_count_per_file(spark: SparkSession, base: str) -> DataFrame:
    """Word frequencies per landed prose file (file_path, token, count)."""
    return count_words_per_file(read_table(spark, base, "prose_lines"))


def word_count_per_day(spark: SparkSession, base: str) -> DataFrame:
    """Word frequencies per UTC day the prose file was written (NULL day when unknown)."""
    return count_words_per_day(read_table(spark, base, "prose_lines"))


def wc_per_file(spark: SparkSession, base: str) -> DataFrame:
    """Lines, words and code-point characters per landed prose file."""
    return file_statistics(read_table(spark, base, "prose_lines"))


def word_length_histogram(spark: SparkSession, base: str) -> DataFrame:
    """Word occurrences per length in code points, per landed prose file."""
    return word_lengths_by_file(read_table(spark, base, "prose_lines"))


def char_count(spark: SparkSession, base: str) -> DataFrame:
    """Frequency of every character (code point) of the prose lines, spaces included."""
    return count_chars(read_table(spark, base, "prose_lines"))


def distinct_word_count(spark: SparkSession, base: str) -> DataFrame:
    """Exact number of distinct words in the prose lines."""
    return count_distinct_words(read_table(spark, base, "prose_lines"))


def line_count(spark: SparkSession, base: str) -> DataFrame:
    """Number of distinct non-null prose lines (replays once, 0 when empty)."""
    return count_lines(read_table(spark, base, "prose_lines"))


def line_frequency(spark: SparkSession, base: str) -> DataFrame:
    """Frequency of each distinct whole prose line, tabs and padding included."""
    return line_frequencies(read_table(spark, base, "prose_lines"))


def approx_distinct_words(spark: SparkSession, base: str) -> DataFrame:
    """HyperLogLog estimate of the distinct words (about 0.4 % standard error)."""
    return estimate_distinct_words(read_table(spark, base, "prose_lines"))


def approx_top_words(spark: SparkSession, base: str) -> DataFrame:
    """Heavy-hitter words with Misra-Gries estimates: every word at 0.1 % of all words or more, none under 0.05 %."""
    return estimate_top_words(read_table(spark, base, "prose_lines"))


def top_words_per_file(spark: SparkSession, base: str) -> DataFrame:
    """The 10 most frequent words of each landed prose file."""
    return most_frequent_per_file(read_table(spark, base, "prose_lines"))
