"""Delimited records: validation, key sets, key-list filters and per-key picks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linetally.functions.text import parse_int32, recency_key, rename_literal, rename_wildcard, split_fields

STUDENT_FIELDS = ("student_id", "name", "course_id", "class_name")
LOCATION_FIELDS = ("student_id", "province", "city", "district")
SCORE_FIELDS = ("student_id", "name", "course_name", "score")


def parse_records(df: DataFrame, names: tuple[str, ...], sep: str = "\t", extra: str = "reject",
                  line_col: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """Add ``valid`` and one column per field name (NULL unless valid) to the
    ``keep`` columns.

    A line is valid when it splits (trailing empty fields dropped) into exactly
    ``len(names)`` fields; with ``extra="truncate"`` longer lines are valid too
    and keep their first fields.  A NULL line is invalid.  The split array is
    an intermediate column, so it is computed once per row.
    """
    if extra not in ("reject", "truncate"):
        raise ValueError("extra must be 'reject' or 'truncate'")
    n = len(names)
    staged = df.select(*keep, split_fields(F.col(line_col), sep).alias("_parts"))
    fits = F.size("_parts") == F.lit(n) if extra == "reject" else F.size("_parts") >= F.lit(n)
    staged = staged.select(*keep, "_parts", F.coalesce(fits, F.lit(False)).alias("valid"))
    return staged.select(*keep, "valid",
                         *[F.when(F.col("valid"), F.get("_parts", i)).alias(name) for i, name in enumerate(names)])


def validate_records(df: DataFrame, names: tuple[str, ...], sep: str = "\t", extra: str = "reject",
                line_col: str = "line", keep: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """``(records, rejects)``: parsed valid records, and the rows of ``df``
    (with ``line_col``) whose line is malformed.  Together they hold every row."""
    parsed = parse_records(df, names, sep, extra, line_col, keep=(*keep, line_col))
    return (parsed.where("valid").select(*keep, *names),
            parsed.where(~F.col("valid")).select(*keep, line_col))


def parse_scores(df: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """Score records with an int ``score``; fields are NULL unless ``valid``.

    Valid when the line has exactly four fields and the fourth is an optional
    sign and decimal digits within the signed 32-bit range.  The split array
    and the parsed score are intermediate columns, computed once per row.
    """
    staged = df.select(*keep, split_fields(F.col(line_col), "\t").alias("_parts"))
    staged = staged.select(*keep, "_parts", parse_int32(F.get("_parts", 3)).alias("_score"))
    valid = F.coalesce((F.size("_parts") == F.lit(4)) & F.col("_score").isNotNull(), F.lit(False))
    staged = staged.select(*keep, "_parts", "_score", valid.alias("valid"))
    return staged.select(
        *keep, "valid",
        *[F.when(F.col("valid"), F.get("_parts", i)).alias(c) for i, c in enumerate(SCORE_FIELDS[:3])],
        F.when(F.col("valid"), F.col("_score")).alias("score"),
    )


def replace_values(df: DataFrame, col: str, pattern: str, replacement: str, wildcard: bool = True) -> DataFrame:
    """Rewrite whole values of ``col`` equal to ``pattern``.

    With ``wildcard`` each ``*`` matches any text that carries over to the
    same ``*`` of ``replacement``, and values already of the replacement's
    form are left alone (so applying it twice changes nothing); otherwise the
    value must equal ``pattern`` literally.
    """
    expr = rename_wildcard(F.col(col), pattern, replacement) if wildcard else \
        rename_literal(F.col(col), pattern, replacement)
    return df.withColumn(col, expr)


def key_set(df: DataFrame, key: str = "student_id", name: str = "key") -> DataFrame:
    """Distinct non-null keys as a one-column table."""
    return df.select(F.col(key).alias(name)).where(F.col(name).isNotNull()).distinct()


def _key_side(keys: DataFrame, on: str) -> DataFrame:
    return keys.withColumnRenamed(keys.columns[0], on).where(F.col(on).isNotNull())


def keep_keys(df: DataFrame, keys: DataFrame, on: str) -> DataFrame:
    """Semi join: rows of ``df`` whose ``on`` equals a key exactly.

    Left duplicates stay; duplicate keys do not multiply rows.  No hint is
    given: adaptive execution broadcasts the key side only when its measured
    size is under the broadcast threshold and otherwise keeps a shuffle join
    whose skewed partitions it splits.
    """
    return df.join(_key_side(keys, on), on, "left_semi")


def drop_keys(df: DataFrame, keys: DataFrame, on: str) -> DataFrame:
    """Anti join: rows of ``df`` whose ``on`` matches no key (NULL never
    matches, so a NULL ``on`` is kept).  Broadcasting as in :func:`keep_keys`."""
    return df.join(_key_side(keys, on), on, "left_anti")


def first_per_key(df: DataFrame, keys: list[str], order: list[Column], values: list[str]) -> DataFrame:
    """One row per key: the values of the row with the smallest ``order``.

    This is an aggregate (``min`` of a struct), so it combines map-side and a
    hot key never gathers its rows into one task.
    """
    packed = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)], *[F.col(v) for v in values])
    best = df.groupBy(*keys).agg(F.min(packed).alias("_best"))
    return best.select(*keys, *[F.col(f"_best.{v}").alias(v) for v in values])


def latest_per_key(df: DataFrame, keys: list[str], values: list[str],
                   written_at: str = "written_at", line_id: str = "line_id") -> DataFrame:
    """One row per key: values of the latest record (greatest written_at, NULL
    oldest, then greatest line_id), as a map-side-combinable aggregate."""
    packed = F.struct(recency_key(written_at, line_id).alias("_recency"), *[F.col(v) for v in values])
    best = df.groupBy(*keys).agg(F.max(packed).alias("_best"))
    return best.select(*keys, *[F.col(f"_best.{v}").alias(v) for v in values])
