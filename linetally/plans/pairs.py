"""Pairs found without comparing everything: tokens of the same line, and ids one typing error apart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.functions.text import split_fields
from linetally.operators.counts import count_by
from linetally.operators.records import SCORE_FIELDS, STUDENT_FIELDS
from linetally.plans.common import SPLIT_COMMA_SQL, SPLIT_TAB_SQL, TOKEN_INPUT_SQL, token_input, valid_records
from linetally.sources.landed import read_table

FREQUENT_TOKEN_PAIRS_SQL = f"""WITH item AS (
  SELECT DISTINCT line_id, unnest({SPLIT_COMMA_SQL}) AS token FROM ({TOKEN_INPUT_SQL})),
n AS (SELECT count(*) AS n FROM ({TOKEN_INPUT_SQL})),
single AS (SELECT token, count(*) AS lines FROM item GROUP BY token HAVING 1000 * count(*) >= (SELECT n FROM n)),
often AS (SELECT * FROM item JOIN single USING (token))
SELECT a.token AS token_a, b.token AS token_b, count(*) AS lines,
  CAST(count(*) * (SELECT n FROM n) AS DOUBLE) / (any_value(a.lines) * any_value(b.lines)) AS lift
FROM often a JOIN often b ON a.line_id = b.line_id AND a.token < b.token
GROUP BY 1, 2 HAVING 1000 * count(*) >= (SELECT n FROM n)"""

_NAMED_SQL = " UNION ALL ".join(
    f"""SELECT parts[1] AS id, parts[2] AS name FROM (SELECT DISTINCT line_id, line, {SPLIT_TAB_SQL} AS parts FROM {table} WHERE line IS NOT NULL)
WHERE len(parts) = 4 AND parts[2] <> ''""" for table in ("student_lines", "score_lines"))
LIKELY_SAME_STUDENT_SQL = f"""WITH named AS (SELECT id, name, count(*) AS records FROM ({_NAMED_SQL}) GROUP BY 1, 2),
pair AS (
  SELECT a.id AS id_a, b.id AS id_b, name, a.records AS records_a, b.records AS records_b,
    string_split(a.id, '') AS x, string_split(b.id, '') AS y
  FROM named a JOIN named b USING (name) WHERE a.id < b.id AND abs(length(a.id) - length(b.id)) <= 1)
SELECT id_a, id_b, name, records_a, records_b FROM pair
WHERE length(id_a) = length(id_b) AND len(list_filter(range(1, length(id_a) + 1), lambda i: x[i] <> y[i])) = 1
  OR length(id_a) < length(id_b) AND len(list_filter(range(1, length(id_b) + 1), lambda i: id_b[:i - 1] || id_b[i + 1:] = id_a)) > 0
  OR length(id_a) > length(id_b) AND len(list_filter(range(1, length(id_a) + 1), lambda i: id_a[:i - 1] || id_a[i + 1:] = id_b)) > 0"""


def frequent_pairs(tokens: DataFrame, one_in: int = 1000) -> DataFrame:
    """``token_a, token_b, lines, lift`` of tokens found together in at least one of ``one_in`` lines.

    Only tokens that are frequent enough on their own are paired. Of those there are at most ``one_in`` times
    the tokens of an average line, so neither rare tokens nor one that stands everywhere multiply the pairs.
    """
    lines = token_input(tokens)
    all_lines = lines.agg(F.count(F.lit(1))).scalar()
    items = lines.select("line_id", F.explode(F.array_distinct(split_fields("line", ","))).alias("token"))
    frequent = count_by(items, "token", name="n").where(F.col("n") * one_in >= all_lines)
    together = items.join(frequent, "token").groupBy("line_id").agg(F.sort_array(F.collect_list(F.struct("token", "n"))).alias("own"))
    pairs = F.flatten(F.transform("own", lambda a, i: F.transform(
        F.slice("own", i + 2, F.size("own")), lambda b: F.struct(a.alias("a"), b.alias("b")))))
    lift = (F.col("lines") * all_lines).cast("double") / (F.col("a.n") * F.col("b.n"))
    return (count_by(together.select(F.explode(pairs).alias("pair")).select("pair.*"), "a", "b", name="lines")
            .where(F.col("lines") * one_in >= all_lines)
            .select(F.col("a.token").alias("token_a"), F.col("b.token").alias("token_b"), "lines", lift.alias("lift")))


def one_typing_error_apart(named: DataFrame) -> DataFrame:
    """Pairs of different ids with the same name, where one character was inserted, deleted or replaced.

    ``named`` has ``id, name, records``. Such ids have a text in common that is left when at most one character
    is deleted from each. Ids meet on that text and are then compared exactly.
    """
    shorter = F.transform(F.sequence(F.lit(1), F.char_length("id")),
                          lambda i: F.concat(F.substring("id", 1, i - 1), F.substring("id", i + 1, F.char_length("id"))))
    left_over = F.when(F.col("id") == "", F.array("id")).otherwise(F.array_union(F.array("id"), shorter))
    meeting = named.select("name", F.explode(left_over).alias("text"), "id", "records")
    side = lambda which: meeting.select("name", "text", F.col("id").alias(f"id_{which}"), F.col("records").alias(f"records_{which}"))
    return (side("a").join(side("b"), ["name", "text"]).where((F.col("id_a") < F.col("id_b")) & (F.levenshtein("id_a", "id_b", 1) == 1))
            .select("id_a", "id_b", "name", "records_a", "records_b").distinct())


def same_students(students: DataFrame, scores: DataFrame) -> DataFrame:
    """Ids of both tables that are probably one student."""
    rows = valid_records(students, STUDENT_FIELDS).select("student_id", "name") \
        .union(valid_records(scores, SCORE_FIELDS).select("student_id", "name"))
    named = count_by(rows.where("name <> ''").withColumnRenamed("student_id", "id"), "id", "name", name="records")
    return one_typing_error_apart(named)


def frequent_token_pairs(spark: SparkSession, base: str) -> DataFrame:
    """Comma tokens that often stand in the same line, and how much more often than by chance."""
    return frequent_pairs(read_table(spark, base, "token_lines"))


def likely_same_student(spark: SparkSession, base: str) -> DataFrame:
    """Student ids with the same name that differ by one typing error."""
    return same_students(read_table(spark, base, "student_lines"), read_table(spark, base, "score_lines"))
