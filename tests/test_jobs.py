"""File-to-file jobs through the command-line entry point."""

from __future__ import annotations

import glob
import os

import pytest

from linetally.__main__ import main


# Student, location and score lines below are made up for the tests.


def read_parts(folder):
    out = []
    for path in sorted(glob.glob(os.path.join(folder, "**", "part-*"), recursive=True)):
        with open(path, encoding="utf-8") as f:
            out.extend(f.read().split("\n")[:-1])
    return out


def write_text(path, lines):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write("".join(line + "\n" for line in lines))


def test_word_count_from_text_files(spark, scratch):
    write_text(os.path.join(scratch, "in", "a.txt"), ["hello world", "  hello\tSpark ", "", "Hello world,"])
    out = os.path.join(scratch, "out")
    assert main(["word_count", "--input", os.path.join(scratch, "in"), "--output", out, "--format", "text"]) == 0
    assert read_parts(out) == ["Hello\t1", "Spark\t1", "hello\t2", "world\t1", "world,\t1"]
    with pytest.raises(FileExistsError):
        main(["word_count", "--input", os.path.join(scratch, "in"), "--output", out, "--format", "text"])


def test_line_count_and_numeric_jobs(spark, scratch):
    write_text(os.path.join(scratch, "t", "a.txt"), ["a,b,1,22,中文", "a,,007,-5,3.5,,", "", ",,", " a,a1,中,5"])
    for job, want in (("line_count", ["5"]), ("numeric_sum", ["35"]), ("numeric_avg", ["8"])):
        out = os.path.join(scratch, job)
        main([job, "--input", os.path.join(scratch, "t"), "--output", out, "--format", "text"])
        assert read_parts(out) == want


def test_whitelist_job_writes_in_id_order(spark, scratch):
    write_text(os.path.join(scratch, "loc", "l.txt"), ["s1\t河北\t石家庄\t长安区", "s5\t山东\t济南\t历下区", "s2\t河北\t保定"])
    write_text(os.path.join(scratch, "st", "s.txt"), ["s5\t钱五\tc1\t软件1班\textra", "s1\t张一\tc1\t计算机1班",
                                                      "s2\t李二\tc1\t软件2班", "s10\t王十\tc3\t计算机*班"])
    out = os.path.join(scratch, "out")
    main(["whitelist_students", "--input", os.path.join(scratch, "loc"), "--input", os.path.join(scratch, "st"),
          "--output", out, "--format", "text"])
    assert read_parts(out) == ["s1\t张一\tc1\t计算机1班", "s5\t钱五\tc1\t软件1班"]


def test_union_line_count_of_parquet_tables(spark, small_dir, scratch):
    out = os.path.join(scratch, "u")
    main(["union_line_count", "--input", os.path.join(small_dir, "student_lines.parquet"),
          "--input", os.path.join(small_dir, "location_lines.parquet"), "--output", out])
    from linetally.plans.students import union_line_count
    assert read_parts(out) == [str(union_line_count(spark, small_dir).first()[0])]


def test_stream_job_runs_once_and_resumes(spark, scratch):
    from linetally.streaming.jobs import read_word_count
    from tests.landed import landed
    landing, out, chk = (os.path.join(scratch, n) for n in ("landing", "out", "chk"))
    landed(spark, ["a b", "b"]).write.parquet(landing)
    args = ["stream_word_count", "--input", landing, "--output", out, "--checkpoint", chk, "--once"]
    main(args)
    landed(spark, ["a b"], first_id=1).unionByName(landed(spark, ["c"], first_id=9)) \
        .write.mode("append").parquet(landing)
    main(args)
    assert dict((r.token, r["count"]) for r in read_word_count(spark, out).collect()) == {"a": 1, "b": 2, "c": 1}


def test_daily_merge_job(spark, scratch):
    import datetime as dt
    from linetally.plans.daily import current_result
    from tests.landed import landed
    table = os.path.join(scratch, "prose")
    landed(spark, ["a", "b"], landed_at=dt.datetime(2026, 3, 2)).unionByName(
        landed(spark, ["a"], landed_at=dt.datetime(2026, 3, 3), first_id=1)).write.parquet(table)
    state = os.path.join(scratch, "state")
    main(["word_count_incremental_merge", "--input", table, "--output", state])
    main(["word_count_incremental_merge", "--input", table, "--output", state])
    got = dict((r.token, r["count"]) for r in current_result(spark, state).collect())
    assert got == {"a": 1, "b": 1}


def test_validate_scores_job_writes_typed_and_quarantine(spark, scratch):
    from tests.landed import landed
    table = os.path.join(scratch, "scores")
    lines = ["s1\tA\tm\t007", "s2\tB\tm\tNA", "short", None, "s3\tC\tm\t５"]
    landed(spark, lines).unionByName(landed(spark, ["s1\tA\tm\t007"])).write.parquet(table)
    out = os.path.join(scratch, "validated")
    main(["validate_scores", "--input", table, "--output", out])
    typed = sorted((r.line_id, r.student_id, r.score) for r in spark.read.parquet(f"{out}/typed").collect())
    quarantined = sorted((r.line_id, r.line) for r in spark.read.parquet(f"{out}/quarantine").collect())
    assert typed == [(1, "s1", 7), (5, "s3", 5)]
    assert quarantined == [(2, "s2\tB\tm\tNA"), (3, "short"), (4, None)]
