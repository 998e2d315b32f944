"""Words that are typical of a file, and words that must not be passed on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.functions.text import WORD_SEPARATORS, split_words
from linetally.operators.counts import count_by
from linetally.operators.records import keep_keys
from linetally.operators.tokens import explode_words
from linetally.plans.common import PROSE_INPUT_SQL, WORDS_SQL, prose_input
from linetally.plans.tokens import blacklist_entries
from linetally.sources.landed import read_table

WORD_TFIDF_PER_FILE_SQL = f"""WITH n AS (
  SELECT file_path, token, count(*) AS count FROM (SELECT file_path, unnest({WORDS_SQL}) AS token FROM ({PROSE_INPUT_SQL})) GROUP BY 1, 2)
SELECT file_path, token, count, files, count * ln((SELECT count(DISTINCT file_path) FROM prose_lines WHERE line IS NOT NULL) / files) AS weight
FROM n JOIN (SELECT token, count(*) AS files FROM n GROUP BY token) USING (token)"""

# Each line becomes a list of words and the white space between them.
MASK_BLOCKED_WORDS_SQL = rf"""WITH piece AS (
  SELECT line_id, unnest(p) AS piece, generate_subscripts(p, 1) AS place
  FROM (SELECT line_id, regexp_extract_all(line, '[^ \t\n\r\f]+|[ \t\n\r\f]+') AS p FROM ({PROSE_INPUT_SQL}))),
blocked AS (
  SELECT DISTINCT piece AS word FROM (SELECT DISTINCT piece FROM piece)
  JOIN (SELECT DISTINCT line AS entry FROM blacklist_lines WHERE line <> '') ON starts_with(piece, entry)
  WHERE regexp_matches(piece, '^[^ \t\n\r\f]'))
SELECT line_id, coalesce(string_agg(CASE WHEN word IS NULL THEN piece ELSE repeat('*', length(piece)) END, '' ORDER BY place), '') AS line,
  count(word) AS masked
FROM (SELECT DISTINCT line_id FROM ({PROSE_INPUT_SQL})) LEFT JOIN piece USING (line_id) LEFT JOIN blocked ON piece = word
GROUP BY line_id"""


def typical_words(prose: DataFrame) -> DataFrame:
    """``file_path, token, count, files, weight``: counts weighed by how few files have the word.

    Counts are combined per file and word first, so a word that occurs in every file is one row per file
    where its number of files is joined back.
    """
    lines = prose_input(prose, "file_path")
    counts = count_by(explode_words(lines, keep=("file_path",)), "file_path", "token")
    files = count_by(counts, "token", name="files")
    all_files = prose.where(F.col("line").isNotNull()).agg(F.count_distinct("file_path")).scalar()
    return counts.join(files, "token").select("file_path", "token", "count", "files",
                                              (F.col("count") * F.log(all_files / F.col("files"))).alias("weight"))


def words_with_beginnings(words: DataFrame, beginnings: DataFrame) -> DataFrame:
    """The distinct ``token`` values that start with a ``key``.

    A word is looked up by its own beginnings, but only of the lengths that keys have; there are at most
    as many lengths as the longest key has characters.
    """
    keys = beginnings.where("key <> ''")
    lengths = F.array(*[F.lit(row[0]) for row in keys.select(F.char_length("key")).distinct().collect()]).cast("array<int>")
    fitting = F.filter(lengths, lambda n: n <= F.char_length("token"))
    starts = words.select("token").distinct().select("token", F.explode(F.transform(fitting, lambda n: F.substring("token", 1, n))).alias("_start"))
    return keep_keys(starts, keys, "_start").select("token").distinct()


def masked_lines(prose: DataFrame, blacklist: DataFrame) -> DataFrame:
    """``line_id, line, masked``: each character of a blocked word becomes ``*``, all else stays."""
    lines = prose_input(prose)
    words = lines.select("line_id", F.explode(F.array_distinct(split_words("line"))).alias("token"))
    blocked = keep_keys(words, words_with_beginnings(words, blacklist_entries(blacklist)), "token") \
        .groupBy("line_id").agg(F.collect_list("token").alias("_blocked"))
    pieces = F.regexp_extract_all("line", F.lit(f"[^{WORD_SEPARATORS}]+|[{WORD_SEPARATORS}]+"), 0)
    is_blocked = lambda piece: F.array_contains("_blocked", piece)
    stars = F.transform(pieces, lambda piece: F.when(is_blocked(piece), F.repeat(F.lit("*"), F.char_length(piece))).otherwise(piece))
    return lines.join(blocked, "line_id", "left").select(
        "line_id", F.when(F.col("_blocked").isNull(), F.col("line")).otherwise(F.array_join(stars, "")).alias("line"),
        F.when(F.col("_blocked").isNull(), 0).otherwise(F.size(F.filter(pieces, is_blocked))).cast("bigint").alias("masked"))


def word_tfidf_per_file(spark: SparkSession, base: str) -> DataFrame:
    """How typical each word is of each prose file."""
    return typical_words(read_table(spark, base, "prose_lines"))


def mask_blocked_words(spark: SparkSession, base: str) -> DataFrame:
    """The prose lines with every word masked that begins with a blacklist entry."""
    return masked_lines(read_table(spark, base, "prose_lines"), read_table(spark, base, "blacklist_lines"))
