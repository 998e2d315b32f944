"""Row generators that turn text lines into words, tokens and characters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linetally.functions.text import split_fields, split_words

NUMERIC = "numeric"
ALPHA = "alpha"
CHINESE = "chinese"

_CLASS_PATTERNS = (
    (NUMERIC, r"\A[0-9]+\z"),
    (ALPHA, r"\A[a-zA-Z]+\z"),
    (CHINESE, r"\A[\x{4e00}-\x{9fa5}]+\z"),
)


def explode_words(df: DataFrame, col: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """One ``token`` row per whitespace-separated word of ``col``."""
    return df.select(*keep, F.explode(split_words(F.col(col))).alias("token"))


def explode_tokens(df: DataFrame, col: str = "line", sep: str = ",", keep: tuple[str, ...] = ()) -> DataFrame:
    """One ``token`` row per ``sep``-separated token; trailing empties dropped,
    interior empty tokens kept, the empty line gives one empty token."""
    return df.select(*keep, F.explode(split_fields(F.col(col), sep)).alias("token"))


def explode_chars(df: DataFrame, col: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """One ``token`` row per Unicode code point (spaces included).

    Splitting on the empty pattern yields code points (and one empty string
    for an empty line, dropped after the explode so the filter stays in
    generated code).
    """
    chars = df.select(*keep, F.explode(F.split(F.col(col), "", -1)).alias("token"))
    return chars.where(F.col("token") != F.lit(""))


def numeric_value(token: Column) -> Column:
    """The integer value of an all-ASCII-digit token, else NULL.

    The cast runs only for all-digit tokens; a value beyond 64 bits fails the
    job (ANSI cast) instead of wrapping.
    """
    return F.when(token.rlike(r"\A[0-9]+\z"), token.cast("bigint"))


def numeric_tokens(df: DataFrame, col: str = "line", sep: str = ",", keep: tuple[str, ...] = ()) -> DataFrame:
    """``n bigint`` for every all-digit token ('007' is 7); others dropped."""
    tokens = explode_tokens(df, col, sep, keep)
    return tokens.select(*keep, numeric_value(F.col("token")).alias("n")).where(F.col("n").isNotNull())


def token_class(token: Column) -> Column:
    """'numeric', 'alpha' or 'chinese' for a whole-token match, else NULL."""
    expr = None
    for name, pattern in _CLASS_PATTERNS:
        expr = F.when(token.rlike(pattern), F.lit(name)) if expr is None else expr.when(token.rlike(pattern), F.lit(name))
    return expr


def classify_tokens(df: DataFrame, col: str = "line", sep: str = ",", keep: tuple[str, ...] = ()) -> DataFrame:
    """``token, token_class`` for classifiable tokens; other tokens dropped."""
    tokens = explode_tokens(df, col, sep, keep)
    return tokens.select(*keep, "token", token_class(F.col("token")).alias("token_class")) \
        .where(F.col("token_class").isNotNull())
