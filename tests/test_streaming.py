"""Streaming jobs over a landing folder that receives files in several steps,
with a stop and restart from the checkpoint in between."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from linetally.streaming import jobs, tables
from tests.landed import LANDED_SCHEMA, landed, rows

# All landed lines below (names, ids, scores) are made up for the tests.
DAY1 = dt.datetime(2026, 3, 2, 10, 0)
DAY2 = dt.datetime(2026, 3, 3, 10, 0)


def run_steps(spark, scratch, steps, start):
    """Write each step's rows into the landing folder, run the job over it, and
    restart the job from its checkpoint after the first step."""
    landing, checkpoint = os.path.join(scratch, "landing"), os.path.join(scratch, "checkpoint")
    for i, step in enumerate(steps):
        step.write.mode("append").parquet(landing)
        query = start(jobs.landed_stream(spark, landing, LANDED_SCHEMA), checkpoint)
        query.processAllAvailable()
        query.stop()


def test_word_count_survives_restart_and_ignores_late_replays(spark, scratch):
    out = os.path.join(scratch, "out")
    first = landed(spark, ["a b", "b c", None], landed_at=DAY1)
    second = landed(spark, ["a b"], landed_at=DAY2, first_id=1).unionByName(
        landed(spark, ["c d"], landed_at=DAY2, first_id=10))
    run_steps(spark, scratch, [first, second], lambda s, c: jobs.start_word_count(s, c, out))
    assert dict(rows(jobs.read_word_count(spark, out))) == {"a": 1, "b": 2, "c": 2, "d": 1}


def test_line_count(spark, scratch):
    out = os.path.join(scratch, "out")
    steps = [landed(spark, ["x", "", None], landed_at=DAY1), landed(spark, ["x", "y"], first_id=2, landed_at=DAY2)]
    run_steps(spark, scratch, steps, lambda s, c: jobs.start_line_count(s, c, out))
    assert rows(jobs.read_line_count(spark, out)) == [(3,)]


def test_windowed_counts_take_late_files(spark, scratch):
    out = os.path.join(scratch, "out")
    on_time = landed(spark, ["a a"], written_at=DAY2, landed_at=DAY2)
    late = landed(spark, ["a"], written_at=DAY1, landed_at=DAY2 + dt.timedelta(days=4), first_id=5)
    run_steps(spark, scratch, [on_time, late], lambda s, c: jobs.start_windowed_word_count(s, c, out))
    got = rows(jobs.read_windowed_word_count(spark, out), "window_start", "token", "count")
    assert got == [(DAY1, "a", 1), (DAY2, "a", 2)]


def test_validate_scores_splits_typed_and_quarantine(spark, scratch):
    typed, quarantine = os.path.join(scratch, "typed"), os.path.join(scratch, "q")
    steps = [landed(spark, ["s1\tA\tm\t7", "s2\tB\tm\tNA", None], landed_at=DAY1),
             landed(spark, ["s1\tA\tm\t7"], landed_at=DAY2, first_id=1)]
    run_steps(spark, scratch, steps, lambda s, c: jobs.start_validate_scores(s, c, typed, quarantine))
    assert rows(spark.read.parquet(typed), "line_id", "student_id", "score") == [(1, "s1", 7)]
    assert rows(spark.read.parquet(quarantine), "line_id") == [(2,), (3,)]


def test_roster_keeps_the_newest_written_record(spark, scratch):
    out = os.path.join(scratch, "out")
    newer = landed(spark, ["s1\tA\tc1\tK2"], written_at=DAY2, landed_at=DAY2)
    older_but_late = landed(spark, ["s1\tA\tc1\tK1", "s2\tB\tc1\tK9"], written_at=DAY1,
                            landed_at=DAY2 + dt.timedelta(days=1), first_id=5)
    run_steps(spark, scratch, [newer, older_but_late], lambda s, c: jobs.start_roster_upsert(s, c, out))
    assert rows(jobs.read_roster(spark, out)) == [("s1", "c1", "A", "K2"), ("s2", "c1", "B", "K9")]


def test_whitelist_admits_students_whatever_lands_first(spark, scratch):
    out = os.path.join(scratch, "out")
    students_dir, locations_dir = os.path.join(scratch, "st"), os.path.join(scratch, "loc")
    checkpoint = os.path.join(scratch, "ckpt")
    steps = [
        (landed(spark, ["s1\tA\tc1\tK", "s2\tB\tc1\tK\textra"]), landed(spark, ["s2\tp\tc\td"])),
        (landed(spark, ["s3\tC\tc1\tK"], first_id=3), landed(spark, ["s1\tp\tc\td", "s1\tq\tc\td", "s3\tp\tc"],
                                                               first_id=2)),
    ]
    for st, loc in steps:
        st.write.mode("append").parquet(students_dir)
        loc.write.mode("append").parquet(locations_dir)
        q = jobs.start_whitelist_students(jobs.landed_stream(spark, students_dir, LANDED_SCHEMA),
                                          jobs.landed_stream(spark, locations_dir, LANDED_SCHEMA), checkpoint, out)
        q.processAllAvailable()
        q.stop()
    assert rows(spark.read.parquet(out), "student_id", "class_name") == [("s1", "K"), ("s2", "K")]


def test_token_count_minus_static_blacklist(spark, scratch):
    out = os.path.join(scratch, "out")
    blacklist = landed(spark, ["a", ""])
    steps = [landed(spark, ["a,b,,c", "b"], landed_at=DAY1), landed(spark, ["a,b,,c", ",,", ""], first_id=1,
                                                                        landed_at=DAY2)]
    run_steps(spark, scratch, steps, lambda s, c: jobs.start_token_count_excluding(s, blacklist, c, out))
    assert dict(rows(jobs.read_word_count(spark, out))) == {"b": 2, "c": 1}


def test_dedup_lines_forwards_each_id_once(spark, scratch):
    out = os.path.join(scratch, "out")
    steps = [landed(spark, ["x", None], landed_at=DAY1),
             landed(spark, ["x", None, "y"], landed_at=DAY2 + dt.timedelta(days=3), first_id=1)]
    run_steps(spark, scratch, steps, lambda s, c: jobs.start_dedup_lines(s, c, out))
    assert rows(spark.read.parquet(out), "line_id", "line") == [(1, "x"), (2, None), (3, "y")]


def test_best_score_upsert(spark, scratch):
    out = os.path.join(scratch, "out")
    steps = [landed(spark, ["s1\tA\tm\t70", "s1\tA\tm\tNA"], landed_at=DAY1),
             landed(spark, ["s1\tA\tm\t+90", "s1\tA\tx\t5", "s1\tA\tm\t80"], first_id=5, landed_at=DAY2)]
    run_steps(spark, scratch, steps, lambda s, c: jobs.start_best_score_upsert(s, c, out))
    assert rows(jobs.read_best_scores(spark, out)) == [("s1", "m", 90), ("s1", "x", 5)]


def test_route_by_name_appends_to_shard_folders(spark, scratch):
    out = os.path.join(scratch, "out")
    steps = [landed(spark, ["s1\t张一\tm\t7", "s2\tB\tm\tNA", "bad"], landed_at=DAY1),
             landed(spark, ["s1\t张一\tm\t7"], first_id=1, landed_at=DAY2).unionByName(
                 landed(spark, ["s3\t 张一\tm\t1"], first_id=10, landed_at=DAY2))]
    run_steps(spark, scratch, steps, lambda s, c: jobs.start_route_by_name(s, c, out))
    got = rows(spark.read.parquet(out), "shard", "student_id", "score")
    assert got == [(0, "s1", "7"), (1, "s2", "NA"), (1, "s3", "1")]


def test_watermark_counts_emit_closed_windows_once_and_drop_late_lines(spark, scratch):
    out = os.path.join(scratch, "out")
    h0 = dt.datetime(2026, 3, 2, 10, 0)
    steps = [
        landed(spark, ["a a"], written_at=h0, landed_at=h0),
        landed(spark, ["b"], written_at=h0 + dt.timedelta(days=2), landed_at=h0 + dt.timedelta(days=2), first_id=2),
        # Written in the first hour but landing two days later: beyond the one-day limit.
        landed(spark, ["a"], written_at=h0, landed_at=h0 + dt.timedelta(days=2), first_id=3),
        landed(spark, ["c"], written_at=h0 + dt.timedelta(days=4), landed_at=h0 + dt.timedelta(days=4), first_id=4),
    ]
    run_steps(spark, scratch, steps, lambda s, c: jobs.start_watermark_word_count(s, c, out, lateness="1 day"))
    got = rows(spark.read.parquet(out), "window_start", "token", "count")
    assert got == [(h0, "a", 2), (h0 + dt.timedelta(days=2), "b", 1)]


def test_reading_a_table_before_any_batch(spark, scratch):
    assert rows(jobs.read_line_count(spark, os.path.join(scratch, "none"))) == [(0,)]
    assert jobs.read_word_count(spark, os.path.join(scratch, "none")).count() == 0


def test_a_file_from_the_future_drops_no_other_lines(spark, scratch):
    future = landed(spark, ["x"], written_at=dt.datetime(2036, 1, 1), first_id=100)
    normal = landed(spark, ["a b"], written_at=dt.datetime(2026, 3, 2, 10, 5), first_id=1)
    out = os.path.join(scratch, "windows")
    run_steps(spark, scratch, [future, normal], lambda s, c: jobs.start_windowed_word_count(s, c, out))
    assert {r.token for r in jobs.read_windowed_word_count(spark, out).collect()} == {"x", "a", "b"}


def test_compaction_keeps_the_table_and_drops_replaced_folders(spark, scratch, monkeypatch):
    monkeypatch.setattr(tables, "COMPACT_EVERY", 2)
    out, landing = os.path.join(scratch, "out"), os.path.join(scratch, "landing")
    for n in range(7):
        landed(spark, [f"all w{n}"], first_id=n + 1, landed_at=DAY1).coalesce(1).write.mode("append").parquet(landing)
    stream = spark.readStream.schema(LANDED_SCHEMA).option("maxFilesPerTrigger", 1).parquet(landing)
    jobs.start_word_count(stream, os.path.join(scratch, "checkpoint"), out, {"availableNow": True}).awaitTermination()
    assert dict(rows(jobs.read_word_count(spark, out))) == {"all": 7, **{f"w{n}": 1 for n in range(7)}}
    left = {name for name in os.listdir(out) if not name.startswith((".", "_"))}
    assert "upto=5" in left and "batch=6" in left and not left & {"batch=0", "batch=1", "batch=2", "batch=3", "upto=1"}


def test_a_failed_compaction_and_a_replay_lose_nothing(spark, scratch, monkeypatch):
    out = os.path.join(scratch, "out")
    batch = lambda *pairs: spark.createDataFrame(pairs, "token string, count long")
    content = lambda: dict(rows(tables.read_keyed(spark, out, ["token"], ["count"])))
    sink = tables.KeyedSink(out, ["token"], every=2)
    sink.write(batch(("a", 1), ("b", 1)), 0)
    with monkeypatch.context() as broken:
        broken.setattr(tables, "_latest", lambda *_: (_ for _ in ()).throw(OSError("stopped")))
        with pytest.raises(OSError):
            sink.write(batch(("a", 2)), 1)
    assert content() == {"a": 2, "b": 1} and not [name for name in os.listdir(out) if name.startswith("_comp")]
    restarted = tables.KeyedSink(out, ["token"], every=2)
    for number, rows_of_batch in ((1, [("a", 2)]), (1, [("a", 2)]), (2, [("c", 5)]), (3, [("a", 3)])):
        restarted.write(batch(*rows_of_batch), number)
    assert content() == {"a": 3, "b": 1, "c": 5}
    assert {"upto=3", "batch=0"} <= set(os.listdir(out))         # an earlier run's folder is left alone, but not read
    assert tables.compact(spark, out, ["token"]) is None
