"""Class membership over time, and results as they stood when they were written."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linetally.operators.asof import with_latest_before
from linetally.plans.common import VALID_SCORES_SQL, VALID_STUDENTS_SQL, valid_scores, valid_students
from linetally.sources.landed import read_table

SCORES_WITH_CLASS_AT_TIME_SQL = f"""WITH score AS (
  SELECT s.*, l.written_at FROM ({VALID_SCORES_SQL}) s
  JOIN (SELECT DISTINCT line_id, written_at FROM score_lines) l USING (line_id)),
student AS (SELECT *, row_number() OVER (ORDER BY written_at ASC NULLS FIRST, line_id) AS recency FROM ({VALID_STUDENTS_SQL})),
found AS (
  SELECT m.student_id, m.written_at, arg_max(s.class_name, s.recency) AS class_name
  FROM (SELECT DISTINCT student_id, written_at FROM score WHERE written_at IS NOT NULL) m
  JOIN student s ON s.student_id = m.student_id AND (s.written_at IS NULL OR s.written_at <= m.written_at)
  GROUP BY 1, 2)
SELECT line_id, s.student_id, course_name, score, class_name
FROM score s LEFT JOIN found f ON f.student_id = s.student_id AND f.written_at = s.written_at"""

STUDENT_CLASS_HISTORY_SQL = f"""WITH moment AS (
  SELECT student_id, written_at, arg_max(class_name, line_id) AS class_name FROM ({VALID_STUDENTS_SQL}) GROUP BY 1, 2),
change AS (
  SELECT *, lag(class_name) OVER (PARTITION BY student_id ORDER BY written_at ASC NULLS FIRST) IS DISTINCT FROM class_name AS changed
  FROM moment)
SELECT student_id, class_name, written_at AS valid_from,
  lead(written_at) OVER (PARTITION BY student_id ORDER BY written_at ASC NULLS FIRST) AS valid_to
FROM change WHERE changed"""


def with_class_at_time(scores: DataFrame, students: DataFrame) -> DataFrame:
    """Valid score records with the class that the student had when the result was written."""
    rows = valid_scores(scores, keep=("written_at",), fields=("student_id", "course_name", "score"))
    records = valid_students(students, keep=("written_at",), once=False)
    return (with_latest_before(rows, records, "student_id", ["class_name"])
            .select("line_id", "student_id", "course_name", "score", "class_name"))


def class_periods(students: DataFrame) -> DataFrame:
    """``student_id, class_name, valid_from, valid_to``: periods without gaps, the last one open.

    Records are first reduced to one per student and moment, so an id that occurs in every file has
    at most as many rows to order as there are files.
    """
    moments = (valid_students(students, keep=("written_at",), once=False).groupBy("student_id", "written_at")
               .agg(F.max(F.struct("line_id", "class_name"))["class_name"].alias("class_name")))
    in_order = Window.partitionBy("student_id").orderBy("written_at")
    changes = (moments.withColumn("_before", F.lag("class_name").over(in_order))
               .where(~F.col("_before").eqNullSafe(F.col("class_name"))))
    return changes.select("student_id", "class_name", F.col("written_at").alias("valid_from"),
                          F.lead("written_at").over(in_order).alias("valid_to"))


def scores_with_class_at_time(spark: SparkSession, base: str) -> DataFrame:
    """Every valid result with the student's class at the time it was written."""
    return with_class_at_time(read_table(spark, base, "score_lines"), read_table(spark, base, "student_lines"))


def student_class_history(spark: SparkSession, base: str) -> DataFrame:
    """The periods in which each student belonged to each class."""
    return class_periods(read_table(spark, base, "student_lines"))
