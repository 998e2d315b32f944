"""Shared inputs of the jobs: de-duplicated lines and validated records.

Replays are identical copies of a line, so jobs whose result does not change
when a row repeats (distinct sets, min, max, latest) skip the de-duplication
and save a full shuffle; jobs that count or emit rows ask for ``once=True``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linetally.functions.text import DECIMAL_DIGITS, DECIMAL_DIGIT_VALUES, parse_int32, split_fields
from linetally.operators.records import (
    LOCATION_FIELDS,
    SCORE_FIELDS,
    STUDENT_FIELDS,
    key_set,
)
from linetally.sources.landed import input_lines, once_per_line_id

# Java-style split (trailing empty fields dropped) of a column in DuckDB SQL.
SPLIT_COMMA_SQL = ("CASE WHEN rtrim(line, ',') = '' AND line <> '' THEN []::VARCHAR[] "
                   "ELSE string_split(rtrim(line, ','), ',') END")
SPLIT_TAB_SQL = ("CASE WHEN rtrim(line, chr(9)) = '' AND line <> '' THEN []::VARCHAR[] "
                 "ELSE string_split(rtrim(line, chr(9)), chr(9)) END")
WORDS_SQL = r"regexp_extract_all(line, '[^ \t\n\r\f]+')"
SCORE_VALUE_SQL = (f"CASE WHEN regexp_full_match(translate(parts[4], '{DECIMAL_DIGITS}', '{DECIMAL_DIGIT_VALUES}'), '[+-]?[0-9]+') "
                   f"THEN TRY_CAST(translate(parts[4], '{DECIMAL_DIGITS}', '{DECIMAL_DIGIT_VALUES}') AS INTEGER) END")

# Distinct non-null lines of a landed table (replays removed).
PROSE_INPUT_SQL = "SELECT DISTINCT line_id, file_path, written_at, landed_at, line FROM prose_lines WHERE line IS NOT NULL"
TOKEN_INPUT_SQL = "SELECT DISTINCT line_id, file_path, line FROM token_lines WHERE line IS NOT NULL"

VALID_STUDENTS_SQL = f"""SELECT line_id, file_path, written_at, parts[1] AS student_id, parts[2] AS name,
       parts[3] AS course_id, parts[4] AS class_name
FROM (SELECT DISTINCT line_id, file_path, written_at, line, {SPLIT_TAB_SQL} AS parts
      FROM student_lines WHERE line IS NOT NULL)
WHERE len(parts) = 4"""

VALID_LOCATIONS_SQL = f"""SELECT line_id, written_at, parts[1] AS student_id, parts[2] AS province,
       parts[3] AS city, parts[4] AS district
FROM (SELECT DISTINCT line_id, written_at, line, {SPLIT_TAB_SQL} AS parts
      FROM location_lines WHERE line IS NOT NULL)
WHERE len(parts) = 4"""

LOCATION_KEYS_SQL = f"SELECT DISTINCT student_id AS key FROM ({VALID_LOCATIONS_SQL})"

VALID_SCORES_SQL = f"""SELECT line_id, file_path, student_id, name, course_name, score FROM (
  SELECT line_id, file_path, parts[1] AS student_id, parts[2] AS name, parts[3] AS course_name,
         {SCORE_VALUE_SQL} AS score
  FROM (SELECT DISTINCT line_id, file_path, line, {SPLIT_TAB_SQL} AS parts
        FROM score_lines WHERE line IS NOT NULL)
  WHERE len(parts) = 4)
WHERE score IS NOT NULL"""


def _emit(staged: DataFrame, keep: tuple[str, ...], ok: Column, fields: list[Column]) -> DataFrame:
    """Rows of ``staged`` where ``ok`` holds, with ``keep`` and ``fields``.

    The record is emitted by a generator of zero or one row instead of a
    filter: a filter would be pushed below the staged columns and re-evaluate
    the split and the parse for every use, while this way each row is
    split and parsed once inside one code-generated stage.
    """
    return staged.select(*keep, F.inline(F.when(ok, F.array(F.struct(*fields)))))


def _staged_parts(df: DataFrame, keep: tuple[str, ...], sep: str = "\t") -> DataFrame:
    return df.where(F.col("line").isNotNull()).select(*keep, split_fields(F.col("line"), sep).alias("_parts"))


def valid_records(df: DataFrame, names: tuple[str, ...], keep: tuple[str, ...] = (), once: bool = True,
                  extra: str = "reject") -> DataFrame:
    """Valid records of a landed table with ``keep`` columns and the fields.

    Parsing and validation run before the de-duplication, so only valid rows
    and the needed columns are shuffled.
    """
    keep = tuple(dict.fromkeys(("line_id", *keep)))
    n = len(names)
    staged = _staged_parts(df, keep)
    ok = F.size("_parts") == F.lit(n) if extra == "reject" else F.size("_parts") >= F.lit(n)
    valid = _emit(staged, keep, ok, [F.get("_parts", i).alias(name) for i, name in enumerate(names)])
    return once_per_line_id(valid, *keep, *names) if once else valid


def valid_students(df: DataFrame, keep: tuple[str, ...] = (), once: bool = True) -> DataFrame:
    """Valid student records (``student_id, name, course_id, class_name``)."""
    return valid_records(df, STUDENT_FIELDS, keep, once)


def valid_locations(df: DataFrame, keep: tuple[str, ...] = (), once: bool = True) -> DataFrame:
    """Valid location records (``student_id, province, city, district``)."""
    return valid_records(df, LOCATION_FIELDS, keep, once)


def valid_scores(df: DataFrame, keep: tuple[str, ...] = (), once: bool = True,
                 fields: tuple[str, ...] = SCORE_FIELDS) -> DataFrame:
    """Valid score records with an int ``score``.

    With ``once`` only ``keep`` and ``fields`` travel through the replay
    de-duplication; copies of a line agree on every field, so any subset is
    de-duplicated exactly.
    """
    keep = tuple(dict.fromkeys(("line_id", *keep)))
    staged = _staged_parts(df, keep)
    staged = staged.select(*keep, "_parts", parse_int32(F.get("_parts", 3)).alias("_score"))
    ok = (F.size("_parts") == F.lit(4)) & F.col("_score").isNotNull()
    parsed = [F.get("_parts", i).alias(name) for i, name in enumerate(SCORE_FIELDS[:3])]
    valid = _emit(staged, keep, ok, [*parsed, F.col("_score").alias("score")])
    return once_per_line_id(valid.select(*keep, *fields), *keep, *fields) if once else valid


def location_keys(locations: DataFrame) -> DataFrame:
    """Whitelist keys: distinct first fields of well-formed location lines."""
    return key_set(valid_locations(locations, once=False), "student_id", "key")


def student_keys(students: DataFrame) -> DataFrame:
    """Distinct ids of well-formed student lines."""
    return key_set(valid_students(students, once=False), "student_id", "key")


def prose_input(prose: DataFrame, *columns: str) -> DataFrame:
    """Non-null prose lines, once per line_id."""
    return input_lines(prose, *columns)


def token_input(tokens: DataFrame, *columns: str) -> DataFrame:
    """Non-null comma-token lines, once per line_id."""
    return input_lines(tokens, *columns)
