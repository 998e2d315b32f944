"""Joins over time, rankings, masks and pairs on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linetally.plans import histories, pairs, school, wording
from tests.landed import T0, landed, rows


def at(spark, *lines: tuple[int | None, str]) -> DataFrame:
    """Lines with the hour, counted from T0, at which each was written."""
    parts = [landed(spark, [line], first_id=n, written_at=None if hour is None else T0 + dt.timedelta(hours=hour))
             for n, (hour, line) in enumerate(lines, 1)]
    return reduce(DataFrame.unionByName, parts)


def test_scores_keep_the_class_of_their_time(spark):
    students = at(spark, (None, "s1\tA\tc\told"), (5, "s1\tA\tc\tnew"), (5, "s1\tA\td\tnewest"), (80, "s1\tA\tc\tlater"), (3, "s2\tB\tc\tother"))
    scores = at(spark, (0, "s1\tA\tm\t1"), (5, "s1\tA\tm\t2"), (60, "s1\tA\tm\t3"), (100, "s1\tA\tm\t4"), (None, "s1\tA\tm\t5"),
                (2, "s2\tB\tm\t6"), (3, "s2\tB\tm\t7"), (9, "s3\tC\tm\t8"))
    got = dict(rows(histories.with_class_at_time(scores.unionByName(scores), students), "score", "class_name"))
    assert got == {1: "old", 2: "newest", 3: "newest", 4: "later", 5: None, 6: None, 7: "other", 8: None}


def test_class_periods_leave_no_gaps(spark):
    students = at(spark, (None, "s1\tA\tc\ta"), (1, "s1\tA\tc\ta"), (2, "s1\tA\tc\tb"), (3, "s1\tA\tc\tb"), (4, "s1\tA\tc\ta"))
    hour = lambda n: T0 + dt.timedelta(hours=n)
    got = {(r.class_name, r.valid_from, r.valid_to) for r in histories.class_periods(students).collect()}
    assert got == {("a", None, hour(2)), ("b", hour(2), hour(4)), ("a", hour(4), None)}


def test_equal_totals_share_a_rank(spark):
    students = landed(spark, [f"s{n}\tA\tc\tx" for n in range(5)])
    scores = landed(spark, ["s0\tA\tm\t50", "s0\tA\tm\t90", "s0\tA\tk\t1", "s1\tA\tm\t91", "s2\tA\tm\t100", "s3\tA\tm\t-1"])
    assert rows(school.rank_classes(students, scores), "student_id", "rank", "total") == \
        [("s0", 2, 91), ("s1", 2, 91), ("s2", 1, 100), ("s3", 4, -1)]


def test_all_levels_add_up_alike(spark):
    scores = landed(spark, ["s1\tA\tm\t5", "s1\tA\tm\t7", "s2\tB\tk\t-2", "s9\tC\tm\t4"])
    got = school.totals_by_level(scores, landed(spark, ["s1\tA\tc\tx", "s2\tB\tc\ty"]), landed(spark, ["s1\tp\tq\tr"]))
    sums = got.groupBy("level").agg(F.sum("results").alias("n"), F.sum("total").alias("t")).collect()
    assert len(sums) == 8 and {(r.n, r.t) for r in sums} == {(4, 14)}
    assert rows(got.where("level = ''"), "students", "results", "total") == [(3, 4, 14)]


def test_a_word_in_every_file_weighs_nothing(spark):
    prose = landed(spark, ["all a a"], file_path="f1").unionByName(landed(spark, ["all b"], file_path="f2", first_id=5))
    got = {(r.file_path, r.token): (r["count"], r.files, round(r.weight, 6)) for r in wording.typical_words(prose).collect()}
    assert got == {("f1", "all"): (1, 2, 0), ("f2", "all"): (1, 2, 0), ("f1", "a"): (2, 1, 1.386294), ("f2", "b"): (1, 1, 0.693147)}


def test_masks_keep_white_space_and_length(spark):
    prose = landed(spark, ["bad  badly\tnot-bad Bad\r", "", " ", "fine", "😀x é bad", None])
    got = {r.line_id: (r.line, r.masked) for r in wording.masked_lines(prose, landed(spark, ["bad", "😀", "", "bad", "longer than all"])).collect()}
    assert got == {1: ("***  *****\tnot-bad Bad\r", 2), 2: ("", 0), 3: (" ", 0), 4: ("fine", 0), 5: ("** é ***", 2)}
    assert wording.masked_lines(prose, landed(spark, [""])).agg(F.sum("masked")).first()[0] == 0


def test_pairs_need_enough_common_lines(spark):
    tokens = landed(spark, ["a,b,a", "b,a", "a,c", ",a,", "a"] + ["a"] * 5)
    got = rows(pairs.frequent_pairs(tokens, one_in=5), "token_a", "token_b", "lines", "lift")
    assert got == [("a", "b", 2, 2 * 10 / (10 * 2))]


def test_ids_one_typing_error_apart(spark):
    ids = ["s12", "S12", " s12", "s112", "s21", "", "s", "é1", "é2"]
    found = pairs.same_students(landed(spark, [f"{i}\tAnn\tc\tx" for i in ids] + ["s12\t\tc\tx"]), landed(spark, ["s12\tAnn\tm\tNA", "s13\tBob\tm\t1"]))
    near = {(a, b) for a in ids for b in ids if a < b and _distance(a, b) == 1}
    assert {(r.id_a, r.id_b) for r in found.collect()} == near and ("S12", "s12") in near
    assert found.where("id_b = 's12' and id_a = 'S12'").first().records_b == 2


def _distance(a: str, b: str) -> int:
    if not a or not b:
        return len(a) + len(b)
    return min(_distance(a[1:], b) + 1, _distance(a, b[1:]) + 1, _distance(a[1:], b[1:]) + (a[0] != b[0]))
