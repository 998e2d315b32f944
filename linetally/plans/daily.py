"""Incremental jobs that merge landed UTC days into a table, one day at a time.

State lives in a folder with one numbered step per merged day:

* ``<state>/seen/step=<n>`` (word counts only) holds the line_ids first counted in the step;
* ``<state>/merged/step=<n>`` records the day and how many rows it had;
* ``<state>/result/step=<n>`` is the full result after the step.  It is written last, and its
  ``_SUCCESS`` marker makes the whole step count, so a failed step is simply done again.

A day is merged again when it has other rows than at its last merge, so lines that land later on a
day are counted by the next run.  Lines that were counted before add nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.functions.text import recency_key, utc_date
from linetally.operators.tokens import explode_words
from linetally.plans.common import valid_students
from linetally.plans.prose import WORD_COUNT_SQL
from linetally.plans.students import VALID_STUDENTS_SQL
from linetally.session import fresh_dir
from linetally.sources.landed import once_per_line_id, read_table

WORD_COUNT_INCREMENTAL_MERGE_SQL = WORD_COUNT_SQL
ROSTER_UPSERT_SQL = f"""SELECT student_id, course_id, arg_max(name, recency) AS name,
  arg_max(class_name, recency) AS class_name
FROM (SELECT *, row_number() OVER (ORDER BY written_at ASC NULLS FIRST, line_id) AS recency
      FROM ({VALID_STUDENTS_SQL}))
GROUP BY student_id, course_id"""


def _fs(spark: SparkSession, path: str):
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration())


def _exists(spark: SparkSession, path: str) -> bool:
    return _fs(spark, path).exists(spark._jvm.org.apache.hadoop.fs.Path(path))


def landed_on(day) -> Column:
    """``landed_at`` within UTC calendar day ``day``, as a constant timestamp
    range so the scan can skip row groups and files of other days."""
    start = int(dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc).timestamp())
    return ((F.col("landed_at") >= F.timestamp_seconds(F.lit(start)))
            & (F.col("landed_at") < F.timestamp_seconds(F.lit(start + 86_400))))


def applied_steps(spark: SparkSession, state: str) -> list[int]:
    """Numbers of the complete steps, in order."""
    folder = f"{state}/result"
    if not _exists(spark, folder):
        return []
    listed = _fs(spark, folder).listStatus(spark._jvm.org.apache.hadoop.fs.Path(folder))
    names = [status.getPath().getName() for status in listed]
    return sorted(int(n[len("step="):]) for n in names
                  if n.startswith("step=") and _exists(spark, f"{folder}/{n}/_SUCCESS"))


def current_result(spark: SparkSession, state: str) -> DataFrame | None:
    """The table after the last complete step."""
    done = applied_steps(spark, state)
    return spark.read.parquet(f"{state}/result/step={done[-1]}") if done else None


def _earlier(spark: SparkSession, folder: str, step: int) -> DataFrame | None:
    return spark.read.parquet(folder).where(F.col("step") < step) if step > 1 else None


def merge_word_counts_day(spark: SparkSession, prose: DataFrame, state: str, day, step: int) -> None:
    """Add the word counts of the day's lines that no earlier step has counted."""
    lines = once_per_line_id(prose.where(F.col("line").isNotNull() & landed_on(day)), "line")
    seen = _earlier(spark, f"{state}/seen", step)
    if seen is not None:
        lines = lines.join(seen.select("line_id"), "line_id", "left_anti")
    lines.select("line_id").write.mode("overwrite").parquet(f"{state}/seen/step={step}")
    counts = explode_words(lines).groupBy("token").agg(F.count(F.lit(1)).alias("count"))
    previous = current_result(spark, state)
    if previous is not None:
        counts = previous.unionByName(counts).groupBy("token").agg(F.sum("count").alias("count"))
    counts.write.mode("overwrite").parquet(f"{state}/result/step={step}")


def merge_roster_day(spark: SparkSession, students: DataFrame, state: str, day, step: int) -> None:
    """Merge the valid records landed on ``day`` into the roster: a key takes
    the newer record (written_at, then line_id); new keys are inserted."""
    today = students.where(landed_on(day))
    rows = valid_students(today, ("written_at",), once=False) \
        .select("student_id", "course_id", recency_key().alias("recency"), "name", "class_name")
    previous = current_result(spark, state)
    if previous is not None:
        rows = rows.unionByName(previous)
    packed = F.struct("recency", "name", "class_name")
    merged = rows.groupBy("student_id", "course_id").agg(F.max(packed).alias("_r")) \
        .select("student_id", "course_id", "_r.recency", "_r.name", "_r.class_name")
    merged.write.mode("overwrite").parquet(f"{state}/result/step={step}")


def run_daily(spark: SparkSession, table: DataFrame, state: str, merge) -> DataFrame | None:
    """Merge every landed day that is new or has other rows than when it was last merged, in day order.

    Returns the table after the last step, or None if nothing has ever landed.  Results that a later
    step of the same run replaces are removed.
    """
    days = {r["day"]: r["rows"] for r in table.where(F.col("landed_at").isNotNull())
            .groupBy(utc_date("landed_at").alias("day")).agg(F.count(F.lit(1)).alias("rows")).collect()}
    done = applied_steps(spark, state)
    merged = {}
    if done:
        last = F.max_by("rows", "step").alias("rows")
        recorded = spark.read.parquet(f"{state}/merged").where(F.col("step") <= done[-1])
        merged = {r["day"]: r["rows"] for r in recorded.groupBy("day").agg(last).collect()}
    step, own = (done[-1] if done else 0), []
    for day in sorted(days):
        if merged.get(day) == days[day]:
            continue
        step += 1
        spark.createDataFrame([(day, days[day])], "day date, rows long").coalesce(1) \
            .write.mode("overwrite").parquet(f"{state}/merged/step={step}")
        merge(spark, table, state, day, step)
        own.append(f"{state}/result/step={step}")
        if len(own) > 1:
            replaced = own.pop(0)
            _fs(spark, replaced).delete(spark._jvm.org.apache.hadoop.fs.Path(replaced), True)
    return current_result(spark, state)


def word_count_incremental_merge(spark: SparkSession, base: str) -> DataFrame:
    """Word totals built by merging one landed day after another."""
    state = fresh_dir(spark, "word-count-merge")
    final = run_daily(spark, read_table(spark, base, "prose_lines"), state, merge_word_counts_day)
    return spark.createDataFrame([], "token string, count long") if final is None else final.select("token", "count")


def roster_upsert(spark: SparkSession, base: str) -> DataFrame:
    """Roster built by merging one landed day of student lines after another."""
    state = fresh_dir(spark, "roster-merge")
    final = run_daily(spark, read_table(spark, base, "student_lines"), state, merge_roster_day)
    columns = ["student_id", "course_id", "name", "class_name"]
    return spark.createDataFrame([], ", ".join(f"{c} string" for c in columns)) if final is None else final.select(*columns)
