"""Student and location records: validation, key-list filters, class renames,
per-key picks and exports.

Records are TAB-separated with trailing empty fields dropped; a record is
valid with exactly four verbatim fields.  Ids compare as exact text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.functions.text import rename_literal, rename_wildcard
from linetally.operators.approx import distinct_estimate
from linetally.operators.counts import count_by, distinct_count_by, row_count
from linetally.operators.ordering import with_sequence
from linetally.operators.records import (
    LOCATION_FIELDS,
    STUDENT_FIELDS,
    drop_keys,
    first_per_key,
    keep_keys,
    latest_per_key,
    parse_records,
)
from linetally.plans.common import (
    LOCATION_KEYS_SQL,
    SPLIT_TAB_SQL,
    VALID_LOCATIONS_SQL,
    VALID_STUDENTS_SQL,
    location_keys,
    valid_locations,
    valid_records,
    valid_students,
)
from linetally.session import fresh_dir
from linetally.sources.landed import input_lines, once_per_line_id, read_table
from linetally.sources.sinks import write_tsv

# The class rename: '*' stands for any text, carried over.
OLD_CLASS = "计算机*班"
NEW_CLASS = "计算机科学与技术*班"

RENAMED_CLASS_SQL = """CASE WHEN regexp_full_match(class_name, '(?s)计算机科学与技术.*班') THEN class_name
  WHEN regexp_full_match(class_name, '(?s)计算机(.*)班') THEN regexp_replace(class_name, '(?s)^计算机(.*)班$', '计算机科学与技术\\1班')
  ELSE class_name END"""


def _validated_sql(table: str, names: tuple[str, ...]) -> str:
    fields = ", ".join(f"CASE WHEN coalesce(len(parts) = 4, false) THEN parts[{i + 1}] END AS {n}"
                       for i, n in enumerate(names))
    return f"""SELECT line_id, file_path, line_no, coalesce(len(parts) = 4, false) AS valid, {fields}
FROM (SELECT DISTINCT line_id, file_path, line_no, line, {SPLIT_TAB_SQL} AS parts FROM {table})"""


VALIDATE_STUDENTS_SQL = _validated_sql("student_lines", STUDENT_FIELDS)
VALIDATE_LOCATIONS_SQL = _validated_sql("location_lines", LOCATION_FIELDS)
WHITELIST_KEYS_SQL = LOCATION_KEYS_SQL
WHITELIST_STUDENTS_SQL = f"""SELECT parts[1] AS student_id, parts[2] AS name, parts[3] AS course_id, parts[4] AS class_name
FROM (SELECT DISTINCT line_id, line, {SPLIT_TAB_SQL} AS parts FROM student_lines WHERE line IS NOT NULL)
WHERE len(parts) >= 4 AND parts[1] IN (SELECT key FROM ({LOCATION_KEYS_SQL}))"""
STUDENTS_WITHOUT_LOCATION_SQL = f"""SELECT student_id, name, course_id, class_name FROM ({VALID_STUDENTS_SQL})
WHERE student_id NOT IN (SELECT key FROM ({LOCATION_KEYS_SQL}))"""
CLASS_PROJECTION_SQL = f"SELECT student_id, class_name FROM ({VALID_STUDENTS_SQL})"
CLASS_RENAME_SQL = f"SELECT student_id, {RENAMED_CLASS_SQL} AS class_name FROM ({VALID_STUDENTS_SQL})"
CLASS_RENAME_LITERAL_SQL = f"""SELECT student_id, CASE WHEN class_name = '计算机*班' THEN '计算机科学与技术*班'
  ELSE class_name END AS class_name FROM ({VALID_STUDENTS_SQL})"""
CLASS_SIZES_SQL = f"""SELECT class_name, count(DISTINCT student_id) AS students FROM ({CLASS_RENAME_SQL})
GROUP BY class_name"""
CLASS_ROSTER_SQL = f"""SELECT DISTINCT student_id, class_name FROM ({CLASS_RENAME_SQL})
WHERE student_id IN (SELECT key FROM ({LOCATION_KEYS_SQL}))"""
DEDUP_STUDENTS_BY_KEY_SQL = f"""SELECT student_id, name, course_id, class_name FROM (
  SELECT *, row_number() OVER (PARTITION BY student_id ORDER BY name, course_id, class_name) AS r
  FROM ({VALID_STUDENTS_SQL})) WHERE r = 1"""
NAME_CONFLICTS_SQL = f"""SELECT student_id, count(DISTINCT name) AS names, min(name) AS first_name, max(name) AS last_name
FROM ({VALID_STUDENTS_SQL}) GROUP BY student_id HAVING count(DISTINCT name) >= 2"""
CLASS_CHANGES_SQL = f"""SELECT student_id, course_id, count(DISTINCT class_name) AS classes,
  arg_max(class_name, recency) AS latest_class
FROM (SELECT *, row_number() OVER (ORDER BY written_at ASC NULLS FIRST, line_id) AS recency
      FROM ({VALID_STUDENTS_SQL}))
GROUP BY student_id, course_id HAVING count(DISTINCT class_name) >= 2"""
CURRENT_LOCATION_SQL = f"""SELECT student_id, arg_max(province, recency) AS province, arg_max(city, recency) AS city,
  arg_max(district, recency) AS district
FROM (SELECT *, row_number() OVER (ORDER BY written_at ASC NULLS FIRST, line_id) AS recency
      FROM ({VALID_LOCATIONS_SQL}))
GROUP BY student_id"""
STUDENTS_PER_PROVINCE_SQL = f"""SELECT province, count(DISTINCT student_id) AS students
FROM ({VALID_LOCATIONS_SQL}) GROUP BY province"""
SORT_STUDENTS_BY_ID_SQL = f"""SELECT row_number() OVER (ORDER BY student_id, name, course_id, class_name) AS seq,
  student_id, name, course_id, class_name FROM ({VALID_STUDENTS_SQL})"""
STUDENTS_TSV_ROUNDTRIP_SQL = f"SELECT student_id, name, course_id, class_name FROM ({VALID_STUDENTS_SQL})"
DUPLICATE_LINES_ACROSS_FILES_SQL = """SELECT line, count(DISTINCT file_path) AS files, count(DISTINCT line_id) AS copies
FROM student_lines WHERE line IS NOT NULL AND line <> ''
GROUP BY line HAVING count(DISTINCT file_path) >= 2"""
UNION_LINE_COUNT_SQL = """SELECT (SELECT count(DISTINCT line_id) FROM student_lines WHERE line IS NOT NULL)
     + (SELECT count(DISTINCT line_id) FROM location_lines WHERE line IS NOT NULL) AS line_count"""
UNION_LINE_FREQUENCY_SQL = """SELECT line, count(*) AS count FROM (
  SELECT DISTINCT line_id, line FROM student_lines WHERE line IS NOT NULL
  UNION ALL SELECT DISTINCT line_id, line FROM location_lines WHERE line IS NOT NULL)
GROUP BY line"""


def validated(df: DataFrame, names: tuple[str, ...]) -> DataFrame:
    """One row per distinct line_id (NULL lines included) with ``valid`` and
    the parsed fields, NULL unless valid."""
    parsed = parse_records(df, names, keep=("line_id", "file_path", "line_no"))
    return once_per_line_id(parsed, "file_path", "line_no", "valid", *names)


def students_with_location(students: DataFrame, locations: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Student lines (four or more fields, first four kept) whose id is a key."""
    lines = valid_records(students, STUDENT_FIELDS, extra="truncate", once=False)
    # Filtering by key first leaves fewer rows for the replay de-duplication.
    kept = keep_keys(lines, location_keys(locations), "student_id")
    return once_per_line_id(kept, *STUDENT_FIELDS).select(*keep, *STUDENT_FIELDS)


def students_lacking_location(students: DataFrame, locations: DataFrame) -> DataFrame:
    """Valid records whose id matches no whitelist key."""
    lacking = drop_keys(valid_students(students, once=False), location_keys(locations), "student_id")
    return once_per_line_id(lacking, *STUDENT_FIELDS).select(*STUDENT_FIELDS)


def renamed_classes(students: DataFrame, old: str = OLD_CLASS, new: str = NEW_CLASS, once: bool = True,
                    keep: tuple[str, ...] = ()) -> DataFrame:
    """``student_id, class_name`` of valid records with the wildcard rename applied."""
    rows = valid_students(students, keep, once=once)
    return rows.select(*keep, "student_id", rename_wildcard(F.col("class_name"), old, new).alias("class_name"))


def class_headcounts(students: DataFrame) -> DataFrame:
    """``class_name, students``: distinct students per renamed class."""
    return distinct_count_by(renamed_classes(students, once=False), ["class_name"], "student_id", "students")


def roster_of_whitelisted(students: DataFrame, locations: DataFrame) -> DataFrame:
    """Distinct renamed (student, class) pairs whose id is a whitelist key."""
    pairs = renamed_classes(students, once=False).distinct()
    return keep_keys(pairs, location_keys(locations), "student_id")


def estimate_class_headcounts(students: DataFrame, lg_k: int = 14) -> DataFrame:
    """``class_name, students`` from a HyperLogLog sketch per class (2^14 buckets)."""
    rows = renamed_classes(students, once=False)
    return rows.groupBy("class_name").agg(distinct_estimate("student_id", lg_k).alias("students"))


def smallest_record_per_student(students: DataFrame) -> DataFrame:
    """One valid record per student id, the smallest by (name, course, class)."""
    rows = valid_students(students, once=False)
    return first_per_key(rows, ["student_id"], [F.col("name"), F.col("course_id"), F.col("class_name")],
                         ["name", "course_id", "class_name"]).select(*STUDENT_FIELDS)


def conflicting_names(students: DataFrame) -> DataFrame:
    """``student_id, names, first_name, last_name`` for ids with several names."""
    names = valid_students(students, once=False).select("student_id", "name").distinct()
    return names.groupBy("student_id").agg(
        F.count(F.lit(1)).alias("names"), F.min("name").alias("first_name"), F.max("name").alias("last_name")
    ).where(F.col("names") >= 2)


def changed_classes(students: DataFrame) -> DataFrame:
    """``student_id, course_id, classes, latest_class`` for pairs with several classes."""
    rows = valid_students(students, ("written_at",), once=False)
    per_class = latest_per_key(rows, ["student_id", "course_id", "class_name"], ["line_id", "written_at"])
    return per_class.groupBy("student_id", "course_id").agg(
        F.count(F.lit(1)).alias("classes"),
        F.max(F.struct(F.col("written_at").isNotNull(), "written_at", "line_id", "class_name")).alias("_latest"),
    ).where(F.col("classes") >= 2).select("student_id", "course_id", "classes",
                                          F.col("_latest.class_name").alias("latest_class"))


def latest_locations(locations: DataFrame) -> DataFrame:
    """``student_id, province, city, district`` of each id's latest valid line."""
    rows = valid_locations(locations, ("written_at",), once=False)
    return latest_per_key(rows, ["student_id"], ["province", "city", "district"])


def province_headcounts(locations: DataFrame) -> DataFrame:
    """``province, students``: distinct students per province."""
    return distinct_count_by(valid_locations(locations, once=False), ["province"], "student_id", "students")


def students_in_id_order(students: DataFrame) -> DataFrame:
    """``seq`` plus the fields, ordered by id then the other fields."""
    rows = valid_students(students).select(*STUDENT_FIELDS)
    seq = with_sequence(rows, ["student_id", "name", "course_id", "class_name"])
    return seq.select("seq", *STUDENT_FIELDS)


def lines_in_several_files(students: DataFrame) -> DataFrame:
    """``line, files, copies`` for non-empty texts landed in several files."""
    lines = input_lines(students, "file_path").where(F.col("line") != F.lit(""))
    per_file = lines.groupBy("line", "file_path").agg(F.count(F.lit(1)).alias("_copies"))
    return per_file.groupBy("line").agg(F.count(F.lit(1)).alias("files"), F.sum("_copies").alias("copies")) \
        .where(F.col("files") >= 2)


def union_lines(first: DataFrame, second: DataFrame) -> DataFrame:
    """Distinct lines of each input (replays removed per input), all kept."""
    return input_lines(first).unionByName(input_lines(second))


def write_students_tsv(students: DataFrame, output: str) -> str:
    """Write valid records as strict TSV; a value with LF or CR fails the job
    and leaves no output."""
    rows = valid_students(students).select(*STUDENT_FIELDS)
    return write_tsv(rows, output, list(STUDENT_FIELDS), strict=True)


def read_students_tsv(spark: SparkSession, path: str) -> DataFrame:
    """Read strict student TSV back, keeping lines with exactly four fields."""
    raw = spark.read.option("lineSep", "\n").text(path).withColumnRenamed("value", "line")
    return parse_records(raw, STUDENT_FIELDS).where("valid").select(*STUDENT_FIELDS)


def _line_ids(df: DataFrame) -> DataFrame:
    """Distinct line_ids with a non-null line; a per-input set, kept apart by
    the union that follows."""
    return df.where(F.col("line").isNotNull()).select("line_id").distinct()


def _tables(spark: SparkSession, base: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, base, n) for n in names]


def validate_students(spark: SparkSession, base: str) -> DataFrame:
    """Every distinct student line with ``valid`` and its four fields (NULL unless valid)."""
    return validated(read_table(spark, base, "student_lines"), STUDENT_FIELDS)


def validate_locations(spark: SparkSession, base: str) -> DataFrame:
    """Every distinct location line with ``valid`` and its four fields (NULL unless valid)."""
    return validated(read_table(spark, base, "location_lines"), LOCATION_FIELDS)


def whitelist_keys(spark: SparkSession, base: str) -> DataFrame:
    """Distinct student ids of well-formed location lines."""
    return location_keys(read_table(spark, base, "location_lines"))


def whitelist_students(spark: SparkSession, base: str) -> DataFrame:
    """Student records whose id has a well-formed location line (semi join)."""
    return students_with_location(*_tables(spark, base, "student_lines", "location_lines"))


def students_without_location(spark: SparkSession, base: str) -> DataFrame:
    """Valid student records whose id has no well-formed location line (anti join)."""
    return students_lacking_location(*_tables(spark, base, "student_lines", "location_lines"))


def class_projection(spark: SparkSession, base: str) -> DataFrame:
    """Student id and class of every valid student line, duplicates kept."""
    return valid_students(read_table(spark, base, "student_lines")).select("student_id", "class_name")


def class_rename(spark: SparkSession, base: str) -> DataFrame:
    """Student id and class with '计算机*班' renamed to '计算机科学与技术*班' (wildcard)."""
    return renamed_classes(read_table(spark, base, "student_lines"))


def class_rename_literal(spark: SparkSession, base: str) -> DataFrame:
    """Student id and class with only the literal value '计算机*班' renamed."""
    rows = valid_students(read_table(spark, base, "student_lines"))
    return rows.select("student_id", rename_literal(F.col("class_name"), OLD_CLASS, NEW_CLASS).alias("class_name"))


def class_sizes(spark: SparkSession, base: str) -> DataFrame:
    """Distinct students per renamed class."""
    return class_headcounts(read_table(spark, base, "student_lines"))


def class_roster(spark: SparkSession, base: str) -> DataFrame:
    """Distinct (student id, renamed class) pairs of whitelisted students."""
    return roster_of_whitelisted(*_tables(spark, base, "student_lines", "location_lines"))


def approx_distinct_students_per_class(spark: SparkSession, base: str) -> DataFrame:
    """HyperLogLog estimate of distinct students per renamed class."""
    return estimate_class_headcounts(read_table(spark, base, "student_lines"))


def dedup_students_by_key(spark: SparkSession, base: str) -> DataFrame:
    """One record per student id: the smallest (name, course, class)."""
    return smallest_record_per_student(read_table(spark, base, "student_lines"))


def name_conflicts(spark: SparkSession, base: str) -> DataFrame:
    """Student ids recorded under two or more names, with the smallest and largest name."""
    return conflicting_names(read_table(spark, base, "student_lines"))


def class_changes(spark: SparkSession, base: str) -> DataFrame:
    """(student, course) pairs recorded under several classes, with the latest class."""
    return changed_classes(read_table(spark, base, "student_lines"))


def current_location(spark: SparkSession, base: str) -> DataFrame:
    """Each student's latest location (written_at, then line_id)."""
    return latest_locations(read_table(spark, base, "location_lines"))


def students_per_province(spark: SparkSession, base: str) -> DataFrame:
    """Distinct students with a valid location line per province."""
    return province_headcounts(read_table(spark, base, "location_lines"))


def sort_students_by_id(spark: SparkSession, base: str) -> DataFrame:
    """Valid student records with their position in student id order."""
    return students_in_id_order(read_table(spark, base, "student_lines"))


def duplicate_lines_across_files(spark: SparkSession, base: str) -> DataFrame:
    """Student line texts landed in two or more files, with file and copy counts."""
    return lines_in_several_files(read_table(spark, base, "student_lines"))


def union_line_count(spark: SparkSession, base: str) -> DataFrame:
    """Distinct non-null lines of the student and location tables together."""
    first, second = _tables(spark, base, "student_lines", "location_lines")
    return row_count(_line_ids(first).unionByName(_line_ids(second)), "line_count")


def union_line_frequency(spark: SparkSession, base: str) -> DataFrame:
    """Frequency of each whole line over the student and location tables."""
    return count_by(union_lines(*_tables(spark, base, "student_lines", "location_lines")), "line")


def students_tsv_roundtrip(spark: SparkSession, base: str) -> DataFrame:
    """Valid student records written as strict TSV and read back."""
    out = write_students_tsv(read_table(spark, base, "student_lines"), fresh_dir(spark, "students-tsv"))
    return read_students_tsv(spark, out)
