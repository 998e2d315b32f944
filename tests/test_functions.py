"""Column expressions: exact text, number and hash semantics."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from linetally.functions.text import (
    code_points,
    java_hash_shard,
    parse_int32,
    rename_literal,
    rename_wildcard,
    split_fields,
    split_words,
    utc_date,
)


def java_split(s: str, sep: str) -> list[str]:
    """Split the way java.lang.String.split does for a literal separator."""
    parts = s.split(sep)
    while len(parts) > 1 and parts[-1] == "":
        parts.pop()
    if s != "" and parts == [""]:
        return []
    return parts


def java_hash(s: str) -> int:
    h = 0
    units = s.encode("utf-16-be")
    for i in range(0, len(units), 2):
        h = (h * 31 + int.from_bytes(units[i:i + 2], "big")) & 0xFFFFFFFF
    return h


def one_column(spark, values, expr, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"s {typ}")
    return [r[0] for r in df.select(expr(F.col("s")).alias("r")).collect()]


SPLIT_CASES = ["a,,b,,", ",,", "", "a", ",a", "a,", " a , b ", "中,文,,", ",", "a,b,c", "x,,,y,,,"]


def test_split_fields_matches_java(spark):
    got = one_column(spark, SPLIT_CASES, lambda c: split_fields(c, ","))
    assert got == [java_split(s, ",") for s in SPLIT_CASES]


def test_split_fields_random_strings_match_java(spark):
    rnd = random.Random(7)
    cases = ["".join(rnd.choice(["a", ",", "\t", " ", "中", ""]) for _ in range(rnd.randint(0, 8))) for _ in range(300)]
    for sep in [",", "\t"]:
        got = one_column(spark, cases, lambda c: split_fields(c, sep))
        assert got == [java_split(s, sep) for s in cases]


def test_split_fields_with_regex_metacharacter(spark):
    assert one_column(spark, ["a|b||"], lambda c: split_fields(c, "|")) == [["a", "b"]]


def test_split_fields_null_gives_null(spark):
    assert one_column(spark, [None], lambda c: split_fields(c, ",")) == [None]


def test_words_use_only_five_separators(spark):
    # Vertical tab, no-break space and ideographic space stay inside words.
    line = " hello\tworld\x0bx y　z\r\n a\x0cb  "
    assert one_column(spark, [line], split_words) == [["hello", "world\x0bx y　z", "a", "b"]]


def test_words_of_blank_lines(spark):
    assert one_column(spark, ["", "   ", "\t\r"], split_words) == [[], [], []]


def test_code_points_keep_surrogate_pairs_and_accents(spark):
    assert one_column(spark, ["中😀é ", ""], code_points) == [["中", "😀", "e", "́", " "], []]


@pytest.mark.parametrize("text,value", [
    ("007", 7), ("+7", 7), ("-3", -3), ("105", 105), ("２３", 23), ("٣", 3), ("2147483647", 2147483647),
    ("-2147483648", -2147483648), ("2147483648", None), ("9999999999", None), (" 88", None), ("88 ", None),
    ("95.5", None), ("NA", None), ("", None), ("+", None), ("1\U0001D7CE", None), ("--1", None),
])
def test_parse_int32(spark, text, value):
    assert one_column(spark, [text], parse_int32) == [value]


def test_java_hash_shard_matches_string_hash_code(spark):
    ids = ["s1", "s2", "s10", "s3", "s0", "", "张一", "😀x", "s1042", " s1", "S1", "a" * 40]
    got = one_column(spark, ids, lambda c: java_hash_shard(c, 2))
    assert got == [(java_hash(s) & 0x7FFFFFFF) % 2 for s in ids]
    got7 = one_column(spark, ids, lambda c: java_hash_shard(c, 7))
    assert got7 == [(java_hash(s) & 0x7FFFFFFF) % 7 for s in ids]


def test_rename_wildcard(spark):
    old, new = "计算机*班", "计算机科学与技术*班"
    values = ["计算机1班", "计算机班", "计算机*班", "计算机科学与技术2班", " 计算机1班", "软件5班", "计算机3班\r", None]
    once = one_column(spark, values, lambda c: rename_wildcard(c, old, new))
    assert once == ["计算机科学与技术1班", "计算机科学与技术班", "计算机科学与技术*班", "计算机科学与技术2班",
                    " 计算机1班", "软件5班", "计算机3班\r", None]
    twice = one_column(spark, values, lambda c: rename_wildcard(rename_wildcard(c, old, new), old, new))
    assert twice == once


def test_rename_literal(spark):
    got = one_column(spark, ["计算机*班", "计算机1班"], lambda c: rename_literal(c, "计算机*班", "计算机科学与技术*班"))
    assert got == ["计算机科学与技术*班", "计算机1班"]


def test_utc_date_ignores_session_time_zone(spark):
    df = spark.createDataFrame([("2026-03-01 23:30:00",)], "s string") \
        .select(F.to_timestamp("s").alias("ts"))
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        ts = df.collect()[0][0]
        spark.conf.set("spark.sql.session.timeZone", "Asia/Shanghai")
        got = spark.createDataFrame([(ts,)], "ts timestamp").select(utc_date("ts")).collect()[0][0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert str(got) == "2026-03-01"
