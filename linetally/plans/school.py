"""School-wide tables: student profiles, class rankings and totals at every level."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linetally.functions.text import recency_key
from linetally.operators.counts import count_by
from linetally.operators.records import latest_per_key, replace_values
from linetally.plans.common import (
    VALID_SCORES_SQL,
    VALID_STUDENTS_SQL,
    valid_locations,
    valid_scores,
    valid_students,
)
from linetally.plans.students import CURRENT_LOCATION_SQL, NEW_CLASS, OLD_CLASS, RENAMED_CLASS_SQL, latest_locations
from linetally.sources.landed import read_table

LATEST_STUDENT_SQL = f"""SELECT student_id, arg_max(name, recency) AS name, arg_max(class_name, recency) AS class_name
FROM (SELECT *, row_number() OVER (ORDER BY written_at ASC NULLS FIRST, line_id) AS recency FROM ({VALID_STUDENTS_SQL}))
GROUP BY student_id"""

STUDENT_PROFILE_SQL = f"""SELECT s.student_id, name, class_name, province, city, district, coalesce(results, 0) AS results,
  best_score, avg_score
FROM ({LATEST_STUDENT_SQL}) s LEFT JOIN ({CURRENT_LOCATION_SQL}) l ON l.student_id = s.student_id
LEFT JOIN (SELECT student_id, count(*) AS results, max(score) AS best_score,
             CAST(trunc(sum(score) / count(*)) AS BIGINT) AS avg_score
           FROM ({VALID_SCORES_SQL}) GROUP BY student_id) r ON r.student_id = s.student_id"""

CLASS_RANKING_SQL = f"""SELECT class_name, rank() OVER (PARTITION BY class_name ORDER BY total DESC) AS rank, student_id, courses, total
FROM (SELECT student_id, {RENAMED_CLASS_SQL} AS class_name FROM ({LATEST_STUDENT_SQL}))
JOIN (SELECT student_id, count(*) AS courses, CAST(sum(best) AS BIGINT) AS total
      FROM (SELECT student_id, course_name, max(score) AS best FROM ({VALID_SCORES_SQL}) GROUP BY 1, 2) GROUP BY 1) USING (student_id)"""

SCORE_TOTALS_BY_LEVEL_SQL = f"""SELECT concat_ws(',', CASE WHEN grouping(province) = 0 THEN 'province' END,
    CASE WHEN grouping(class_name) = 0 THEN 'class_name' END, CASE WHEN grouping(course_name) = 0 THEN 'course_name' END) AS level,
  province, class_name, course_name, count(DISTINCT student_id) AS students, count(*) AS results, CAST(sum(score) AS BIGINT) AS total
FROM (SELECT r.student_id, province, class_name, course_name, score FROM ({VALID_SCORES_SQL}) r
      LEFT JOIN ({LATEST_STUDENT_SQL}) s ON s.student_id = r.student_id
      LEFT JOIN ({CURRENT_LOCATION_SQL}) l ON l.student_id = r.student_id)
GROUP BY CUBE (province, class_name, course_name) HAVING count(*) > 0"""


def latest_classes(students: DataFrame) -> DataFrame:
    """``student_id, class_name`` of each student's latest record."""
    return latest_per_key(valid_students(students, keep=("written_at",), once=False), ["student_id"], ["class_name"])


def profiles(students: DataFrame, locations: DataFrame, scores: DataFrame) -> DataFrame:
    """One row per student: latest name, class and location, and a summary of the results.

    The three tables are put below each other and merged by one aggregate, so each student's rows are
    combined before the only shuffle by student.
    """
    latest = lambda *fields: F.struct(recency_key().alias("recency"), *fields)
    rows = (valid_students(students, keep=("written_at",), once=False)
            .select("student_id", latest("name", "class_name").alias("student"))
            .unionByName(valid_locations(locations, keep=("written_at",), once=False)
                         .select("student_id", latest("province", "city", "district").alias("location")), allowMissingColumns=True)
            .unionByName(valid_scores(scores, fields=("student_id", "score")).select("student_id", "score"), allowMissingColumns=True))
    merged = rows.groupBy("student_id").agg(
        F.max("student").alias("student"), F.max("location").alias("location"), F.count("score").alias("results"),
        F.max("score").alias("best_score"), F.sum("score").alias("_total")).where(F.col("student").isNotNull())
    average = F.when(F.col("results") > 0, F.expr("_total div nullif(results, 0)"))
    return merged.select("student_id", "student.name", "student.class_name", "location.province", "location.city",
                         "location.district", "results", "best_score", average.alias("avg_score"))


def rank_classes(students: DataFrame, scores: DataFrame) -> DataFrame:
    """Students of every class by their total over all courses, the best result of each; equal totals share a rank.

    Ranks come from the number of students per total: only distinct totals are ordered, so a class of any
    size needs no task that holds all its students.
    """
    best = (valid_scores(scores, once=False).groupBy("student_id", "course_name").agg(F.max("score").alias("best"))
            .groupBy("student_id").agg(F.count(F.lit(1)).alias("courses"), F.sum("best").alias("total")))
    members = replace_values(latest_classes(students), "class_name", OLD_CLASS, NEW_CLASS).join(best, "student_id")
    higher = Window.partitionBy("class_name").orderBy(F.col("total").desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = (count_by(members, "class_name", "total", name="_students")
             .select("class_name", "total", (F.coalesce(F.sum("_students").over(higher), F.lit(0)) + 1).alias("rank")))
    return members.join(ranks, ["class_name", "total"]).select("class_name", "rank", "student_id", "courses", "total")


def totals_by_level(scores: DataFrame, students: DataFrame, locations: DataFrame) -> DataFrame:
    """Results by province, class and course in every combination.

    Results are first added up per student and course, then per student, so that students are counted
    as rows at every level and no level has to tell them apart again.
    """
    per_course = (valid_scores(scores, fields=("student_id", "course_name", "score")).groupBy("student_id", "course_name")
                  .agg(F.count(F.lit(1)).alias("results"), F.sum("score").alias("total")))
    where = latest_locations(locations).select("student_id", "province")
    placed = per_course.join(latest_classes(students), "student_id", "left").join(where, "student_id", "left")
    per_student = placed.groupBy("student_id", "province", "class_name").agg(F.sum("results").alias("results"), F.sum("total").alias("total"))

    def totals(rows: DataFrame, *course: str) -> DataFrame:
        places = [F.col("province"), F.col("class_name")]
        always = [F.col(c) for c in course]
        level = F.concat_ws(",", *[F.when(F.grouping(c) == 0, F.lit(c)) for c in ("province", "class_name")], *map(F.lit, course))
        name = F.col("course_name") if course else F.lit(None).cast("string")
        return (rows.groupingSets([[*places, *always], [places[0], *always], [places[1], *always], always], *places, *always)
                .agg(level.alias("level"), F.count(F.lit(1)).alias("students"), F.sum("results").alias("results"), F.sum("total").alias("total"))
                .where(F.col("students") > 0)
                .select("level", "province", "class_name", name.alias("course_name"), "students", "results", "total"))

    return totals(placed, "course_name").unionByName(totals(per_student))


def student_profile(spark: SparkSession, base: str) -> DataFrame:
    """One table of all students with their latest data and a summary of their results."""
    return profiles(*(read_table(spark, base, name) for name in ("student_lines", "location_lines", "score_lines")))


def class_ranking(spark: SparkSession, base: str) -> DataFrame:
    """The students of every class ranked by total."""
    return rank_classes(read_table(spark, base, "student_lines"), read_table(spark, base, "score_lines"))


def score_totals_by_level(spark: SparkSession, base: str) -> DataFrame:
    """Results by province, class and course with subtotals that agree."""
    return totals_by_level(*(read_table(spark, base, name) for name in ("score_lines", "student_lines", "location_lines")))
