"""Day-by-day merge jobs: reruns add nothing, resumed runs skip applied days."""

from __future__ import annotations

import datetime as dt
import os

from linetally.plans import daily
from tests.landed import landed, rows

# Lines below are made up for the tests.
D1 = dt.datetime(2026, 3, 2, 10, 0)
D2 = dt.datetime(2026, 3, 3, 10, 0)
D3 = dt.datetime(2026, 3, 4, 10, 0)


def prose_days(spark):
    return (landed(spark, ["a b", "b"], landed_at=D1)
            .unionByName(landed(spark, ["a b"], landed_at=D2, first_id=1))
            .unionByName(landed(spark, ["c", None], landed_at=D3, first_id=7)))


def totals(spark, state):
    return dict(rows(daily.current_result(spark, state)))


def test_word_totals_count_replays_once(spark, scratch):
    state = os.path.join(scratch, "state")
    daily.run_daily(spark, prose_days(spark), state, daily.merge_word_counts_day)
    assert totals(spark, state) == {"a": 1, "b": 2, "c": 1}
    assert daily.applied_steps(spark, state) == [3]          # results that were replaced are gone


def test_rerunning_a_day_adds_nothing(spark, scratch):
    state = os.path.join(scratch, "state")
    df = prose_days(spark)
    daily.run_daily(spark, df, state, daily.merge_word_counts_day)
    daily.merge_word_counts_day(spark, df, state, dt.date(2026, 3, 2), 4)
    daily.merge_word_counts_day(spark, df, state, dt.date(2026, 3, 4), 5)
    assert totals(spark, state) == {"a": 1, "b": 2, "c": 1}


def test_only_new_and_changed_days_are_merged(spark, scratch):
    state = os.path.join(scratch, "state")
    df = prose_days(spark)
    daily.run_daily(spark, df.where("landed_at < '2026-03-03'"), state, daily.merge_word_counts_day)
    calls = []

    def counting_merge(*args):
        calls.append(str(args[3]))
        daily.merge_word_counts_day(*args)

    daily.run_daily(spark, df, state, counting_merge)
    daily.run_daily(spark, df, state, counting_merge)
    assert calls == ["2026-03-03", "2026-03-04"]
    assert totals(spark, state) == {"a": 1, "b": 2, "c": 1}


def test_lines_that_land_later_on_a_merged_day_are_counted(spark, scratch):
    state = os.path.join(scratch, "state")
    df = prose_days(spark)
    daily.run_daily(spark, df, state, daily.merge_word_counts_day)
    more = df.unionByName(landed(spark, ["late b"], landed_at=D1, first_id=20))
    for _ in range(2):
        daily.run_daily(spark, more, state, daily.merge_word_counts_day)
        assert totals(spark, state) == {"a": 1, "b": 3, "c": 1, "late": 1}


def test_records_that_land_later_on_a_merged_day_reach_the_roster(spark, scratch):
    state = os.path.join(scratch, "state")
    first = landed(spark, ["s1\tA\tc1\tK1"], written_at=D1, landed_at=D1)
    daily.run_daily(spark, first, state, daily.merge_roster_day)
    more = first.unionByName(landed(spark, ["s2\tB\tc1\tK2"], written_at=D1, landed_at=D1, first_id=5))
    assert daily.run_daily(spark, more, state, daily.merge_roster_day).count() == 2


def test_an_empty_table_gives_an_empty_typed_result(spark, scratch):
    for table in ("prose_lines", "student_lines"):
        prose_days(spark).limit(0).write.parquet(os.path.join(scratch, f"{table}.parquet"))
    assert daily.word_count_incremental_merge(spark, scratch).dtypes == [("token", "string"), ("count", "bigint")]
    assert daily.roster_upsert(spark, scratch).count() == 0


def test_roster_merge_keeps_newest_written_record(spark, scratch):
    state = os.path.join(scratch, "state")
    df = (landed(spark, ["s1\tA\tc1\tK2"], written_at=D2, landed_at=D2)
          .unionByName(landed(spark, ["s1\tA\tc1\tK1", "s2\tB\tc1\tK9", "bad"], written_at=None, landed_at=D3,
                              first_id=5)))
    final = daily.run_daily(spark, df, state, daily.merge_roster_day)
    got = rows(final, "student_id", "course_id", "name", "class_name")
    assert got == [("s1", "c1", "A", "K2"), ("s2", "c1", "B", "K9")]
