"""Score records: validation, per-course and per-student statistics, ordered,
routed and sharded exports, and sketches.

A valid score line has exactly four TAB fields and a fourth field that is an
optional sign and decimal digits (ASCII or other BMP digits) within 32 bits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.functions.text import java_hash_shard
from linetally.operators.approx import approx_median, bernoulli_keep
from linetally.operators.counts import count_by
from linetally.operators.ordering import top_k, with_sequence
from linetally.operators.records import SCORE_FIELDS, drop_keys, first_per_key, keep_keys, parse_scores
from linetally.plans.common import (
    LOCATION_KEYS_SQL,
    SCORE_VALUE_SQL,
    SPLIT_TAB_SQL,
    VALID_SCORES_SQL,
    VALID_STUDENTS_SQL,
    location_keys,
    student_keys,
    valid_records,
    valid_scores,
)
from linetally.session import fresh_dir
from linetally.sources.landed import once_per_line_id, read_table
from linetally.sources.sinks import read_back_tsv
from linetally.sources.sinks import write_routed as route_rows
from linetally.sources.sinks import write_sharded as shard_rows

# Records of this name go to shard 0 when routing by name.
ROUTED_NAME = "张一"

def score_order(descending: bool = True) -> list:
    """Student id ascending, then the score in the given direction, then name and course ascending."""
    score = F.col("score").desc() if descending else F.col("score").asc()
    return [F.col("student_id"), score, F.col("name"), F.col("course_name")]

VALIDATE_SCORES_SQL = f"""SELECT line_id, file_path, line_no, valid,
  CASE WHEN valid THEN parts[1] END AS student_id, CASE WHEN valid THEN parts[2] END AS name,
  CASE WHEN valid THEN parts[3] END AS course_name, CASE WHEN valid THEN score END AS score
FROM (SELECT *, coalesce(len(parts) = 4 AND score IS NOT NULL, false) AS valid FROM (
  SELECT *, CASE WHEN len(parts) = 4 THEN {SCORE_VALUE_SQL} END AS score FROM (
    SELECT DISTINCT line_id, file_path, line_no, line, {SPLIT_TAB_SQL} AS parts FROM score_lines)))"""
COURSE_SCORE_STATS_SQL = f"""SELECT course_name, count(*) AS n, CAST(sum(score) AS BIGINT) AS total,
  CAST(trunc(sum(score) / count(*)) AS BIGINT) AS avg_score, min(score) AS min_score, max(score) AS max_score
FROM ({VALID_SCORES_SQL}) GROUP BY course_name"""
STUDENT_AVG_SCORE_SQL = f"""SELECT student_id, count(*) AS n, CAST(sum(score) AS BIGINT) AS total,
  CAST(trunc(sum(score) / count(*)) AS BIGINT) AS avg_score
FROM ({VALID_SCORES_SQL}) GROUP BY student_id"""
BEST_SCORE_PER_STUDENT_SQL = f"""SELECT student_id, name, course_name, score FROM (
  SELECT *, row_number() OVER (PARTITION BY student_id ORDER BY score DESC, name, course_name) AS r
  FROM ({VALID_SCORES_SQL})) WHERE r = 1"""
COURSE_TOPPERS_SQL = f"""SELECT DISTINCT s.course_name, s.student_id, s.score FROM ({VALID_SCORES_SQL}) s
JOIN (SELECT course_name, max(score) AS m FROM ({VALID_SCORES_SQL}) GROUP BY course_name) t
  ON s.course_name = t.course_name AND s.score = t.m"""
SCORE_HISTOGRAM_SQL = f"""SELECT course_name, CAST(floor(score / 10) * 10 AS INTEGER) AS bucket, count(*) AS n
FROM ({VALID_SCORES_SQL}) GROUP BY course_name, bucket"""
BUSIEST_STUDENTS_SQL = f"""SELECT CAST(rank AS INTEGER) AS rank, student_id, n FROM (
  SELECT row_number() OVER (ORDER BY n DESC, student_id) AS rank, student_id, n
  FROM (SELECT student_id, count(*) AS n FROM ({VALID_SCORES_SQL}) GROUP BY student_id)) WHERE rank <= 20"""
ORPHAN_SCORES_SQL = f"""SELECT line_id, student_id, name, course_name, score FROM ({VALID_SCORES_SQL})
WHERE student_id NOT IN (SELECT student_id FROM ({VALID_STUDENTS_SQL}))"""
WHITELISTED_SCORE_REPORT_SQL = f"""SELECT row_number() OVER (ORDER BY student_id, score DESC, name, course_name) AS seq,
  student_id, name, course_name, score FROM ({VALID_SCORES_SQL})
WHERE student_id IN (SELECT key FROM ({LOCATION_KEYS_SQL}))"""
SCORE_SECONDARY_SORT_SQL = f"""SELECT row_number() OVER (ORDER BY student_id, score DESC, name, course_name) AS seq,
  student_id, name, course_name, score FROM ({VALID_SCORES_SQL})"""
JAVA_HASH_SHARD_SQL = """CAST(list_reduce(list_prepend(0, flatten(list_transform(string_split(student_id, ''),
  lambda c: CASE WHEN unicode(c) >= 65536 THEN [55296 + ((unicode(c) - 65536) >> 10), 56320 + ((unicode(c) - 65536) & 1023)]
  ELSE [unicode(c)] END))), lambda h, u: (h * 31 + u) % 2147483648) % 2 AS INTEGER)"""
SCORE_SHARDED_SORT_SQL = f"""SELECT shard,
  row_number() OVER (PARTITION BY shard ORDER BY student_id, score DESC, name, course_name) AS seq,
  student_id, name, course_name, score
FROM (SELECT *, {JAVA_HASH_SHARD_SQL} AS shard FROM ({VALID_SCORES_SQL}))"""
SCORE_SHARD_SIZES_SQL = f"""SELECT shard, count(*) AS rows, count(DISTINCT student_id) AS students
FROM (SELECT *, {JAVA_HASH_SHARD_SQL} AS shard FROM ({VALID_SCORES_SQL})) GROUP BY shard"""
ROUTE_BY_NAME_SQL = f"""SELECT CASE WHEN parts[2] = '张一' THEN 0 ELSE 1 END AS shard, parts[1] AS student_id,
  parts[2] AS name, parts[3] AS course_name, parts[4] AS score
FROM (SELECT DISTINCT line_id, line, {SPLIT_TAB_SQL} AS parts FROM score_lines WHERE line IS NOT NULL)
WHERE len(parts) = 4"""
REJECT_RATE_PER_FILE_SQL = f"""SELECT file_path, count(*) AS lines, count(*) FILTER (WHERE NOT valid) AS rejected
FROM ({VALIDATE_SCORES_SQL}) GROUP BY file_path"""


def validated_scores(scores: DataFrame) -> DataFrame:
    """One row per distinct line_id (NULL lines included) with ``valid`` and
    the parsed fields, NULL unless valid."""
    parsed = parse_scores(scores, keep=("line_id", "file_path", "line_no"))
    return once_per_line_id(parsed, "file_path", "line_no", "valid", *SCORE_FIELDS)


def course_statistics(scores: DataFrame) -> DataFrame:
    """``course_name, n, total, avg_score, min_score, max_score``."""
    rows = valid_scores(scores, fields=("course_name", "score"))
    return rows.groupBy("course_name").agg(
        F.count(F.lit(1)).alias("n"), F.sum("score").alias("total"),
        F.min("score").alias("min_score"), F.max("score").alias("max_score"),
    ).select("course_name", "n", "total", F.expr("total div n").alias("avg_score"), "min_score", "max_score")


def student_averages(scores: DataFrame) -> DataFrame:
    """``student_id, n, total, avg_score``."""
    rows = valid_scores(scores, fields=("student_id", "score"))
    return rows.groupBy("student_id").agg(F.count(F.lit(1)).alias("n"), F.sum("score").alias("total")) \
        .select("student_id", "n", "total", F.expr("total div n").alias("avg_score"))


def best_records(scores: DataFrame) -> DataFrame:
    """Each student's highest score, ties by smallest name then course."""
    rows = valid_scores(scores, once=False)
    order = [-F.col("score").cast("bigint"), F.col("name"), F.col("course_name")]
    return first_per_key(rows, ["student_id"], order, ["name", "course_name", "score"]).select(*SCORE_FIELDS)


def top_scorers(scores: DataFrame) -> DataFrame:
    """Per course, the students holding its highest score.

    The per-course maximum is a small aggregate; joining it back on
    (course, score) touches only rows that hold a top score.
    """
    rows = valid_scores(scores, once=False).select("course_name", "student_id", "score")
    best = rows.groupBy("course_name").agg(F.max("score").alias("score"))
    return rows.join(best, ["course_name", "score"], "left_semi").distinct() \
        .select("course_name", "student_id", "score")


def score_bands(scores: DataFrame) -> DataFrame:
    """``course_name, bucket, n`` with bucket = score rounded down to ten."""
    rows = valid_scores(scores, fields=("course_name", "score")).withColumn("bucket", (F.col("score") - F.pmod("score", F.lit(10))).cast("int"))
    return count_by(rows, "course_name", "bucket", name="n")


def most_active_students(scores: DataFrame, k: int = 20) -> DataFrame:
    """Top ``k`` ids by valid score lines with their rank."""
    counts = count_by(valid_scores(scores, fields=("student_id",)), "student_id", name="n")
    return top_k(counts, k, [F.col("n").desc(), F.col("student_id")]).select("rank", "student_id", "n")


def scores_without_student(scores: DataFrame, students: DataFrame) -> DataFrame:
    """Valid score lines whose id is no valid student id."""
    orphans = drop_keys(valid_scores(scores, once=False), student_keys(students), "student_id")
    return once_per_line_id(orphans, *SCORE_FIELDS).select("line_id", *SCORE_FIELDS)


def ordered_scores(rows: DataFrame, descending: bool = True) -> DataFrame:
    """``seq``, the position in :func:`score_order`, plus the four fields."""
    return with_sequence(rows.select(*SCORE_FIELDS), score_order(descending)).select("seq", *SCORE_FIELDS)


def whitelisted_in_order(scores: DataFrame, locations: DataFrame) -> DataFrame:
    """Whitelisted score records with ``seq``."""
    kept = keep_keys(valid_scores(scores, once=False), location_keys(locations), "student_id")
    return ordered_scores(once_per_line_id(kept, *SCORE_FIELDS))


def with_shard(rows: DataFrame, shards: int = 2) -> DataFrame:
    """Add ``shard``: the Java string hash of the id modulo ``shards``."""
    return rows.withColumn("shard", java_hash_shard(F.col("student_id"), shards))


def sharded_in_order(scores: DataFrame, shards: int = 2) -> DataFrame:
    """``shard, seq`` and the fields; ``seq`` restarts at 1 in every shard."""
    rows = with_shard(valid_scores(scores).select(*SCORE_FIELDS), shards)
    return with_sequence(rows, score_order(), group=["shard"]).select("shard", "seq", *SCORE_FIELDS)


def shard_sizes(scores: DataFrame, shards: int = 2) -> DataFrame:
    """``shard, rows, students``."""
    rows = with_shard(valid_scores(scores, fields=("student_id",)), shards)
    per_student = rows.groupBy("shard", "student_id").agg(F.count(F.lit(1)).alias("_rows"))
    return per_student.groupBy("shard").agg(F.sum("_rows").alias("rows"), F.count(F.lit(1)).alias("students"))


def routed_by_name(scores: DataFrame, name: str = ROUTED_NAME) -> DataFrame:
    """Valid four-field lines with the score kept as text and ``shard`` 0 for
    ``name`` (exact match) and 1 otherwise."""
    rows = valid_records(scores, SCORE_FIELDS)
    shard = F.when(F.col("name") == F.lit(name), F.lit(0)).otherwise(F.lit(1)).cast("int")
    return rows.select(shard.alias("shard"), *SCORE_FIELDS)


def course_medians(scores: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """``course_name, n, median_score`` from a quantile sketch."""
    med = approx_median(valid_scores(scores, fields=("course_name", "score")), ["course_name"], "score", accuracy)
    return med.select("course_name", "n", F.col("median").cast("int").alias("median_score"))


def sampled_scores(scores: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """Each valid line_id kept with probability ``fraction``.

    The choice hashes the line_id, so it runs before de-duplication and only
    the sample is shuffled; copies of a line are kept or dropped together.
    """
    rows = valid_scores(scores, once=False).where(bernoulli_keep(F.col("line_id"), fraction, seed))
    return once_per_line_id(rows, *SCORE_FIELDS)


def reject_counts(scores: DataFrame) -> DataFrame:
    """``file_path, lines, rejected``."""
    rows = validated_scores(scores)
    return rows.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("lines"), F.count(F.when(~F.col("valid"), F.lit(1))).alias("rejected"))


def write_routed(scores: DataFrame, output: str, name: str = ROUTED_NAME) -> str:
    """Valid records of ``name`` to ``shard=0/``, all others to ``shard=1/``;
    each file in id order."""
    rows = valid_records(scores, SCORE_FIELDS)
    return route_rows(rows.select(*SCORE_FIELDS), output, F.col("name") == F.lit(name), ["student_id"],
                      list(SCORE_FIELDS))


def write_sharded(scores: DataFrame, output: str, shards: int = 2, one_file_per_shard: bool = True,
                  descending: bool = True) -> str:
    """Sorted score records per id-hash shard under ``shard=<k>/``: one file
    per shard, or several sorted files in name order for large shards."""
    rows = valid_scores(scores).select(*SCORE_FIELDS)
    return shard_rows(rows, output, java_hash_shard(F.col("student_id"), shards), score_order(descending), shards,
                      list(SCORE_FIELDS), one_file_per_shard)


def validate_scores(spark: SparkSession, base: str) -> DataFrame:
    """Every distinct score line with ``valid`` and its typed fields (NULL unless valid)."""
    return validated_scores(read_table(spark, base, "score_lines"))


def course_score_stats(spark: SparkSession, base: str) -> DataFrame:
    """Per course: valid score lines, total, truncated mean, lowest and highest."""
    return course_statistics(read_table(spark, base, "score_lines"))


def student_avg_score(spark: SparkSession, base: str) -> DataFrame:
    """Per student: valid score lines, total and truncated mean."""
    return student_averages(read_table(spark, base, "score_lines"))


def best_score_per_student(spark: SparkSession, base: str) -> DataFrame:
    """Each student's best record (ties by name, then course)."""
    return best_records(read_table(spark, base, "score_lines"))


def course_toppers(spark: SparkSession, base: str) -> DataFrame:
    """Students holding each course's highest score."""
    return top_scorers(read_table(spark, base, "score_lines"))


def score_histogram(spark: SparkSession, base: str) -> DataFrame:
    """Valid score lines per course and ten-point band."""
    return score_bands(read_table(spark, base, "score_lines"))


def busiest_students(spark: SparkSession, base: str) -> DataFrame:
    """The 20 ids with the most valid score lines, to expose key skew."""
    return most_active_students(read_table(spark, base, "score_lines"))


def orphan_scores(spark: SparkSession, base: str) -> DataFrame:
    """Valid score lines whose id matches no valid student record."""
    return scores_without_student(read_table(spark, base, "score_lines"), read_table(spark, base, "student_lines"))


def whitelisted_score_report(spark: SparkSession, base: str) -> DataFrame:
    """Score records of whitelisted students with their position (id, best score first)."""
    return whitelisted_in_order(read_table(spark, base, "score_lines"), read_table(spark, base, "location_lines"))


def score_secondary_sort(spark: SparkSession, base: str) -> DataFrame:
    """Valid score records with their position by id ascending, score descending."""
    return ordered_scores(valid_scores(read_table(spark, base, "score_lines")))


def score_sharded_sort(spark: SparkSession, base: str) -> DataFrame:
    """Valid score records with their shard (Java id hash) and position within it."""
    return sharded_in_order(read_table(spark, base, "score_lines"))


def score_shard_sizes(spark: SparkSession, base: str) -> DataFrame:
    """Valid score lines and distinct students per id-hash shard, to expose shard skew."""
    return shard_sizes(read_table(spark, base, "score_lines"))


def route_by_name(spark: SparkSession, base: str) -> DataFrame:
    """Routed records written to one folder per shard and read back."""
    out = write_routed(read_table(spark, base, "score_lines"), fresh_dir(spark, "route-by-name"))
    back = read_back_tsv(spark, out, list(SCORE_FIELDS), partition_col="shard")
    return back.select(F.col("shard").cast("int").alias("shard"), *SCORE_FIELDS)


def approx_score_median_per_course(spark: SparkSession, base: str) -> DataFrame:
    """Exact count and an approximate median score per course."""
    return course_medians(read_table(spark, base, "score_lines"))


def sample_score_lines(spark: SparkSession, base: str) -> DataFrame:
    """About one percent of the valid score lines, chosen by a hash of line_id."""
    return sampled_scores(read_table(spark, base, "score_lines")).select("line_id", *SCORE_FIELDS)


def reject_rate_per_file(spark: SparkSession, base: str) -> DataFrame:
    """Distinct lines and rejected lines per score file."""
    return reject_counts(read_table(spark, base, "score_lines"))
