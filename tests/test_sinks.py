"""Text sinks: exact bytes, refusal of existing targets, all-or-nothing output."""

from __future__ import annotations

import bz2
import glob
import os

import pytest
from pyspark.sql import functions as F

from linetally import jobs
from linetally.operators.records import STUDENT_FIELDS
from linetally.plans import scores, students, tokens
from linetally.sources.sinks import write_tsv
from tests.landed import landed

# Made-up token, student and score lines for the tests.
TOKENS = ["a,b,1,22,中文", "a,,007,-5,3.5,,", "", ",,", " a,a1,中,5", "a,b,1,22,中文", "x\ty,b"]


def part_lines(folder, pattern="part-*"):
    out = []
    for path in sorted(glob.glob(os.path.join(folder, pattern))):
        opener = bz2.open if path.endswith(".bz2") else open
        with opener(path, "rb") as f:
            out.extend(f.read().decode("utf-8").split("\n")[:-1])
    return out


def test_token_count_file_is_sorted_tab_text(spark, scratch):
    out = tokens.write_token_count(landed(spark, TOKENS), os.path.join(scratch, "out"))
    lines = part_lines(out)
    assert lines == sorted(lines, key=lambda s: s.rsplit("\t", 1)[0].encode())
    assert "x\ty\t1" in lines and "\t2" in lines and "a\t3" in lines


def test_bzip2_output_decodes_to_the_same_lines(spark, scratch):
    plain = part_lines(tokens.write_token_count(landed(spark, TOKENS), os.path.join(scratch, "plain")))
    packed_dir = tokens.write_token_count(landed(spark, TOKENS), os.path.join(scratch, "bz"), codec="bzip2")
    assert glob.glob(os.path.join(packed_dir, "part-*.bz2"))
    assert part_lines(packed_dir) == plain


def test_existing_target_is_refused(spark, scratch):
    target = os.path.join(scratch, "exists")
    os.makedirs(target)
    with pytest.raises(FileExistsError):
        tokens.write_token_count(landed(spark, TOKENS), target)
    assert os.listdir(target) == []


def test_failed_strict_write_leaves_nothing_and_rerun_starts_clean(spark, scratch):
    target = os.path.join(scratch, "students")
    bad = landed(spark, ["s1\tA\tc1\tx\ry", "s2\tB\tc1\tz"])
    with pytest.raises(Exception):
        students.write_students_tsv(bad, target)
    assert not os.path.exists(target)
    assert [p for p in os.listdir(scratch) if p.startswith("_staging")] == []
    good = landed(spark, ["s1\tA\tc1\tx", "s2\tB\tc1\tz", "bad line"])
    students.write_students_tsv(good, target)
    back = students.read_students_tsv(spark, target)
    assert sorted(tuple(r) for r in back.collect()) == [("s1", "A", "c1", "x"), ("s2", "B", "c1", "z")]


def test_null_values_do_not_shift_fields(spark, scratch):
    df = spark.createDataFrame([("a", None, "c")], "x string, y string, z string")
    out = write_tsv(df, os.path.join(scratch, "n"))
    assert part_lines(out) == ["a\t\tc"]


def test_routed_output_has_one_folder_per_shard_in_id_order(spark, scratch):
    lines = ["s2\t李二\t语文\t70", "s1\t张一\t数学\t9", "s1\t张一\t语文\t100", "s10\t王十\t数学\t60",
             "s3\t张一\t数学\t007", "s4\t赵四\t数学", "s2\t李二\t数学\tNA"]
    out = scores.write_routed(landed(spark, lines).repartition(3), os.path.join(scratch, "routed"))
    for shard, names in (("0", {"张一"}), ("1", {"李二", "王十"})):
        for path in glob.glob(os.path.join(out, f"shard={shard}", "part-*")):
            got = part_lines(os.path.dirname(path), os.path.basename(path))
            ids = [g.split("\t")[0] for g in got]
            assert ids == sorted(ids)
            assert {g.split("\t")[1] for g in got} <= names
    ids0 = sorted(g.split("\t")[0] for g in part_lines(os.path.join(out, "shard=0")))
    assert ids0 == ["s1", "s1", "s3"]
    assert "s2\t李二\t数学\tNA" in part_lines(os.path.join(out, "shard=1"))


def test_sharded_output_is_one_sorted_file_per_shard(spark, scratch):
    lines = ["s2\t李二\t语文\t70", "s1\t张一\t数学\t9", "s1\t张一\t语文\t100", "s1\t张一\t英语\t85",
             "s10\t王十\t数学\t60", "s2\t李二\t数学\t70", "s3\t张一\t数学\t007", "s4\t赵四\t数学"]
    out = scores.write_sharded(landed(spark, lines).repartition(4), os.path.join(scratch, "sharded"))
    files0 = glob.glob(os.path.join(out, "shard=0", "part-*"))
    assert len(files0) == 1
    assert part_lines(os.path.join(out, "shard=0")) == [
        "s1\t张一\t语文\t100", "s1\t张一\t英语\t85", "s1\t张一\t数学\t9", "s10\t王十\t数学\t60", "s3\t张一\t数学\t7"]
    assert part_lines(os.path.join(out, "shard=1")) == ["s2\t李二\t数学\t70", "s2\t李二\t语文\t70"]


def test_students_roundtrip_law(spark, small_dir):
    from linetally.plans.common import valid_students
    from linetally.sources.landed import read_table
    back = students.students_tsv_roundtrip(spark, small_dir)
    want = valid_students(read_table(spark, small_dir, "student_lines")).select(*STUDENT_FIELDS)
    assert back.exceptAll(want).count() == 0 and want.exceptAll(back).count() == 0
    assert back.where(F.col("student_id").isNull()).count() == 0


def test_sharded_output_as_many_sorted_files(spark, scratch):
    lines = [f"s{i % 37}\tN\tc{i % 5}\t{(i * 7919) % 101}" for i in range(3000)]
    df = landed(spark, lines).repartition(6)
    one = scores.write_sharded(df, os.path.join(scratch, "one"))
    # Keep the sort's partitions apart so each shard really spans several tasks.
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        many = scores.write_sharded(df, os.path.join(scratch, "many"), one_file_per_shard=False)
    finally:
        spark.conf.set(key, before)
    for k in ("0", "1"):
        assert len(glob.glob(os.path.join(one, f"shard={k}", "part-*"))) == 1
        assert part_lines(os.path.join(many, f"shard={k}")) == part_lines(os.path.join(one, f"shard={k}"))
    assert len(glob.glob(os.path.join(many, "shard=*", "part-*"))) > 2


def test_rows_of_a_hot_id_fill_several_files_in_order(spark, scratch):
    lines = [f"s{n if n % 3 else 0:04d}\tName\tc1\tK{n}" for n in range(3000)]
    path = os.path.join(scratch, "lines.parquet")
    landed(spark, lines).write.parquet(path)
    # So few rows would otherwise be gathered in one file.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        jobs.run_class_projection(spark, [path], os.path.join(scratch, "out"))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    files = sorted(glob.glob(os.path.join(scratch, "out", "part-*")))
    ids = [[line.split("\t")[0] for line in open(f, encoding="utf-8")] for f in files]
    assert sum("s0000" in part for part in ids) > 1
    assert [i for part in ids for i in part] == sorted(i for part in ids for i in part)


def test_eight_shards_are_written_by_one_task_each(spark, scratch):
    lines = [f"s{n}\tName\tmath\t{n % 100}" for n in range(500)]
    out = scores.write_sharded(landed(spark, lines).repartition(20), os.path.join(scratch, "sharded"), shards=8)
    files = sorted(glob.glob(os.path.join(out, "shard=*", "part-*")))
    assert len(files) == 8 and sum(len(open(f, encoding="utf-8").readlines()) for f in files) == 500
    for f in files:
        ids = [line.split("\t")[0] for line in open(f, encoding="utf-8")]
        assert ids == sorted(ids)
