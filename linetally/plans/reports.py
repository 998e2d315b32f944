"""Reports across record tables: score statistics per class and per province,
and per-file token frequencies.

Score records are first reduced to one row per student (count, sum, min, max);
only that row meets the student's classes or location in the join.  A student
with very many score lines (the shared walk-in id) is therefore one row, and
the join never pairs every score line with every class.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.functions.text import parse_int32, split_fields, utc_date
from linetally.operators.counts import count_by
from linetally.operators.tokens import explode_tokens
from linetally.plans.common import (
    SCORE_VALUE_SQL,
    SPLIT_COMMA_SQL,
    SPLIT_TAB_SQL,
    TOKEN_INPUT_SQL,
    VALID_SCORES_SQL,
    token_input,
    valid_scores,
)
from linetally.plans.students import (
    CLASS_RENAME_SQL,
    CURRENT_LOCATION_SQL,
    latest_locations,
    renamed_classes,
)
from linetally.plans.landing import LATE_AFTER_SECONDS
from linetally.sources.landed import TIMED_TABLES, once_per_line_id, read_table

_PER_STUDENT_SQL = f"""SELECT student_id, count(*) AS n, sum(score) AS total, min(score) AS lo, max(score) AS hi
FROM ({VALID_SCORES_SQL}) GROUP BY student_id"""

CLASS_SCORE_STATS_SQL = f"""SELECT c.class_name, CAST(count(*) AS BIGINT) AS students, CAST(sum(s.n) AS BIGINT) AS n,
  CAST(sum(s.total) AS BIGINT) AS total, CAST(trunc(sum(s.total) / sum(s.n)) AS BIGINT) AS avg_score,
  min(s.lo) AS min_score, max(s.hi) AS max_score
FROM (SELECT DISTINCT student_id, class_name FROM ({CLASS_RENAME_SQL})) c
JOIN ({_PER_STUDENT_SQL}) s ON s.student_id = c.student_id
GROUP BY c.class_name"""

PROVINCE_SCORE_STATS_SQL = f"""SELECT l.province, CAST(count(*) AS BIGINT) AS students, CAST(sum(s.n) AS BIGINT) AS n,
  CAST(sum(s.total) AS BIGINT) AS total, CAST(trunc(sum(s.total) / sum(s.n)) AS BIGINT) AS avg_score,
  min(s.lo) AS min_score, max(s.hi) AS max_score
FROM ({CURRENT_LOCATION_SQL}) l JOIN ({_PER_STUDENT_SQL}) s ON s.student_id = l.student_id
GROUP BY l.province"""

SCORE_TREND_PER_DAY_SQL = f"""SELECT CAST(timezone('UTC', written_at) AS DATE) AS day, course_name, count(*) AS n,
  CAST(sum(score) AS BIGINT) AS total, CAST(trunc(sum(score) / count(*)) AS BIGINT) AS avg_score,
  min(score) AS min_score, max(score) AS max_score
FROM (SELECT s.*, l.written_at FROM ({VALID_SCORES_SQL}) s
      JOIN (SELECT DISTINCT line_id, written_at FROM score_lines) l USING (line_id))
GROUP BY 1, 2"""

LATE_LINE_SHARE_PER_DAY_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, CAST(timezone('UTC', landed_at) AS DATE) AS day, count(*) AS lines,
  count(*) FILTER (WHERE written_at IS NOT NULL AND epoch_us(landed_at) - epoch_us(written_at) > 3600000000) AS late_lines,
  count(*) FILTER (WHERE written_at IS NOT NULL AND epoch_us(landed_at) - epoch_us(written_at) > 3600000000)
    / count(*) AS late_share
FROM (SELECT DISTINCT line_id, written_at, landed_at FROM {t}) GROUP BY 1, 2""" for t in TIMED_TABLES)

REJECTS_BY_REASON_SQL = f"""SELECT file_path, reason, count(*) AS lines FROM (
  SELECT file_path, CASE WHEN line IS NULL THEN 'null_line' WHEN len(parts) < 4 THEN 'too_few_fields'
    WHEN len(parts) > 4 THEN 'too_many_fields' WHEN ({SCORE_VALUE_SQL}) IS NULL THEN 'bad_score' END AS reason
  FROM (SELECT DISTINCT line_id, file_path, line, {SPLIT_TAB_SQL} AS parts FROM score_lines))
WHERE reason IS NOT NULL GROUP BY 1, 2"""

RECORD_REJECTS_BY_REASON_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, file_path, reason, count(*) AS lines FROM (
  SELECT file_path, CASE WHEN line IS NULL THEN 'null_line' WHEN len(parts) < 4 THEN 'too_few_fields'
    WHEN len(parts) > 4 THEN 'too_many_fields' END AS reason
  FROM (SELECT DISTINCT line_id, file_path, line, {SPLIT_TAB_SQL} AS parts FROM {t}))
WHERE reason IS NOT NULL GROUP BY 1, 2, 3""" for t in ("student_lines", "location_lines"))

TOKEN_COUNT_PER_DAY_SQL = f"""SELECT CAST(timezone('UTC', written_at) AS DATE) AS day, token, count(*) AS count
FROM (SELECT written_at, unnest({SPLIT_COMMA_SQL}) AS token
      FROM (SELECT DISTINCT line_id, written_at, line FROM token_lines WHERE line IS NOT NULL))
GROUP BY 1, 2"""

TOKEN_COUNT_PER_FILE_SQL = f"""SELECT file_path, token, count(*) AS count
FROM (SELECT file_path, unnest({SPLIT_COMMA_SQL}) AS token FROM ({TOKEN_INPUT_SQL}))
GROUP BY file_path, token"""


def scores_per_student(scores: DataFrame) -> DataFrame:
    """One row per student: valid score lines, their sum, lowest and highest."""
    return valid_scores(scores, fields=("student_id", "score")).groupBy("student_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("score").alias("total"),
        F.min("score").alias("lo"), F.max("score").alias("hi"))


def _stats_by(groups: DataFrame, per_student: DataFrame, key: str) -> DataFrame:
    joined = groups.join(per_student, "student_id")
    return joined.groupBy(key).agg(
        F.count(F.lit(1)).alias("students"), F.sum("n").alias("n"), F.sum("total").alias("total"),
        F.min("lo").alias("min_score"), F.max("hi").alias("max_score"),
    ).select(key, "students", "n", "total", F.expr("total div n").alias("avg_score"), "min_score", "max_score")


def class_statistics(scores: DataFrame, students: DataFrame) -> DataFrame:
    """Per renamed class: its students with scores, their valid score lines,
    total, truncated mean, lowest and highest score."""
    classes = renamed_classes(students, once=False).distinct()
    return _stats_by(classes, scores_per_student(scores), "class_name")


def province_statistics(scores: DataFrame, locations: DataFrame) -> DataFrame:
    """The same statistics per province of each student's latest location."""
    where = latest_locations(locations).select("student_id", "province")
    return _stats_by(where, scores_per_student(scores), "province")


def score_trend(scores: DataFrame) -> DataFrame:
    """Per UTC day of written_at (NULL when unknown) and course: valid score
    lines, total, truncated mean, lowest and highest score."""
    rows = valid_scores(scores, keep=("written_at",), fields=("course_name", "score"))
    return rows.withColumn("day", utc_date("written_at")).groupBy("day", "course_name").agg(
        F.count(F.lit(1)).alias("n"), F.sum("score").alias("total"),
        F.min("score").alias("min_score"), F.max("score").alias("max_score"),
    ).select("day", "course_name", "n", "total", F.expr("total div n").alias("avg_score"), "min_score", "max_score")


def late_share(df: DataFrame, table_name: str, late_after_seconds: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Per UTC day of landed_at: distinct lines, lines landing more than
    ``late_after_seconds`` after they were written, and their share."""
    delay_us = F.unix_micros("landed_at") - F.unix_micros("written_at")
    late = F.coalesce(delay_us > F.lit(late_after_seconds * 1_000_000), F.lit(False))
    lines = once_per_line_id(df.select("line_id", utc_date("landed_at").alias("day"), late.alias("late")),
                             "day", "late")
    return lines.groupBy("day").agg(F.count(F.lit(1)).alias("lines"), F.count(F.when(F.col("late"), 1)).alias("late_lines")) \
        .select(F.lit(table_name).alias("table_name"), "day", "lines", "late_lines",
                (F.col("late_lines") / F.col("lines")).alias("late_share"))


def reject_reasons(scores: DataFrame) -> DataFrame:
    """Per score file and reason, the distinct lines rejected for it:
    ``null_line``, ``too_few_fields``, ``too_many_fields`` or ``bad_score``
    (four fields, but the fourth is not a 32-bit integer)."""
    staged = scores.select("line_id", "file_path", "line", split_fields(F.col("line"), "\t").alias("_p"))
    staged = staged.select("line_id", "file_path", F.col("line").isNull().alias("_null"),
                           F.size("_p").alias("_n"), parse_int32(F.get("_p", 3)).alias("_score"))
    reason = (F.when(F.col("_null"), F.lit("null_line")).when(F.col("_n") < 4, F.lit("too_few_fields"))
              .when(F.col("_n") > 4, F.lit("too_many_fields")).when(F.col("_score").isNull(), F.lit("bad_score")))
    rejected = staged.select("line_id", "file_path", reason.alias("reason")).where(F.col("reason").isNotNull())
    return count_by(once_per_line_id(rejected, "file_path", "reason"), "file_path", "reason", name="lines")


def record_reject_reasons(lines: DataFrame, table_name: str, arity: int = 4) -> DataFrame:
    """Per file and reason, the distinct TAB-record lines that are not valid:
    ``null_line``, ``too_few_fields`` (an empty last field counts as missing)
    or ``too_many_fields``."""
    staged = lines.select("line_id", "file_path", F.col("line").isNull().alias("_null"),
                          F.size(split_fields(F.col("line"), "\t")).alias("_n"))
    reason = (F.when(F.col("_null"), F.lit("null_line")).when(F.col("_n") < arity, F.lit("too_few_fields"))
              .when(F.col("_n") > arity, F.lit("too_many_fields")))
    rejected = staged.select("line_id", "file_path", reason.alias("reason")).where(F.col("reason").isNotNull())
    counted = count_by(once_per_line_id(rejected, "file_path", "reason"), "file_path", "reason", name="lines")
    return counted.select(F.lit(table_name).alias("table_name"), "file_path", "reason", "lines")


def count_tokens_per_day(tokens: DataFrame) -> DataFrame:
    """``day, token, count`` by UTC day of ``written_at``."""
    lines = token_input(tokens, "written_at").withColumn("day", utc_date("written_at"))
    return count_by(explode_tokens(lines, keep=("day",)), "day", "token")


def count_tokens_per_file(tokens: DataFrame) -> DataFrame:
    """``file_path, token, count``."""
    return count_by(explode_tokens(token_input(tokens, "file_path"), keep=("file_path",)), "file_path", "token")


def class_score_stats(spark: SparkSession, base: str) -> DataFrame:
    """Score statistics of each renamed class's students."""
    return class_statistics(read_table(spark, base, "score_lines"), read_table(spark, base, "student_lines"))


def province_score_stats(spark: SparkSession, base: str) -> DataFrame:
    """Score statistics per province of each student's latest location."""
    return province_statistics(read_table(spark, base, "score_lines"), read_table(spark, base, "location_lines"))


def score_trend_per_day(spark: SparkSession, base: str) -> DataFrame:
    """Score statistics per UTC written day and course."""
    return score_trend(read_table(spark, base, "score_lines"))


def late_line_share_per_day(spark: SparkSession, base: str) -> DataFrame:
    """Per table and landed day: lines, late lines and their share."""
    return reduce(DataFrame.unionByName, [late_share(read_table(spark, base, t), t) for t in TIMED_TABLES])


def rejects_by_reason(spark: SparkSession, base: str) -> DataFrame:
    """Rejected score lines per file and reason."""
    return reject_reasons(read_table(spark, base, "score_lines"))


def record_rejects_by_reason(spark: SparkSession, base: str) -> DataFrame:
    """Rejected student and location lines per table, file and reason."""
    return reduce(DataFrame.unionByName, [record_reject_reasons(read_table(spark, base, t), t)
                                          for t in ("student_lines", "location_lines")])


def token_count_per_day(spark: SparkSession, base: str) -> DataFrame:
    """Comma-token frequencies per UTC written day."""
    return count_tokens_per_day(read_table(spark, base, "token_lines"))


def token_count_per_file(spark: SparkSession, base: str) -> DataFrame:
    """Comma-token frequencies per landed token file."""
    return count_tokens_per_file(read_table(spark, base, "token_lines"))
