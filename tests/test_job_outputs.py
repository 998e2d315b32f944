"""Exact output of the file jobs on a few lines, worked out by hand. All lines are made up for the tests."""

from __future__ import annotations

import os

import pytest

from linetally.__main__ import main
from tests.test_jobs import read_parts, write_text

INPUTS = {
    "prose": ["ab a", "é"],
    "lines": ["x\ty", "", "x\ty"],
    "more": ["z", ""],
    "tokens": ["a,1,中", "a,b1,,"],
    "blacklist": ["a"],
    "students": ["s2\t李二\tc1\t计算机1班", "s1\t张一\tc2\t软件2班", "s1\t张一\tc1\t计算机*班", "short\tline"],
    "locations": ["s1\t河北\t石家庄\t长安区", "s9\t河北"],
    "scores": ["s2\tB\tm\t5", "s1\tA\tm\t7", "s1\tA\tn\t9", "s3\tC\tm\tNA"],
}


def run(job, inputs, folder, *options):
    """Run a job over the named inputs and return its output folder."""
    for name in inputs:
        write_text(os.path.join(folder, name, "a.txt"), INPUTS[name])
    out = os.path.join(folder, "out")
    args = [part for name in inputs for part in ("--input", os.path.join(folder, name))]
    main([job, *args, "--output", out, "--format", "text", *[part for o in options for part in ("--option", o)]])
    return out


@pytest.mark.parametrize("job, inputs, options, expected", [
    ("char_count", ["prose"], [], [" \t1", "a\t2", "b\t1", "é\t1"]),
    ("line_frequency", ["lines"], [], ["\t1", "x\ty\t2"]),
    ("union_line_frequency", ["lines", "more"], [], ["\t2", "x\ty\t2", "z\t1"]),
    ("token_count_excluding", ["tokens", "blacklist"], [], ["1\t1", "b1\t1", "中\t1"]),
    ("token_class_count", ["tokens"], [], ["alpha\t2", "chinese\t1", "numeric\t1"]),
    ("class_projection", ["students"], [], ["s1\t软件2班", "s1\t计算机*班", "s2\t计算机1班"]),
    ("class_rename", ["students"], [], ["s1\t软件2班", "s1\t计算机科学与技术*班", "s2\t计算机科学与技术1班"]),
    ("class_rename", ["students"], ["match=literal"], ["s1\t软件2班", "s1\t计算机科学与技术*班", "s2\t计算机1班"]),
    ("sort_students_by_id", ["students"], [],
     ["s1\t张一\tc1\t计算机*班", "s1\t张一\tc2\t软件2班", "s2\t李二\tc1\t计算机1班"]),
    ("score_secondary_sort", ["scores"], [], ["s1\tA\tn\t9", "s1\tA\tm\t7", "s2\tB\tm\t5"]),
    ("score_secondary_sort", ["scores"], ["order=ascending"], ["s1\tA\tm\t7", "s1\tA\tn\t9", "s2\tB\tm\t5"]),
    ("score_sharded_sort", ["scores"], ["order=ascending"], ["s1\tA\tm\t7", "s1\tA\tn\t9", "s2\tB\tm\t5"]),
])
def test_text_output(spark, scratch, job, inputs, options, expected):
    assert read_parts(run(job, inputs, scratch, *options)) == expected


def test_roster_holds_each_pair_once(spark, scratch):
    out = run("class_roster", ["students", "locations"], scratch)
    assert sorted(read_parts(out)) == ["s1\t计算机科学与技术*班", "s1\t软件2班"]


@pytest.mark.parametrize("job, table, typed, rejected", [
    ("validate_students", "students", 3, ["short\tline"]),
    ("validate_locations", "locations", 1, ["s9\t河北"]),
])
def test_validation_splits_records_from_other_lines(spark, scratch, job, table, typed, rejected):
    out = run(job, [table], scratch)
    assert spark.read.parquet(f"{out}/typed").count() == typed
    assert [r.line for r in spark.read.parquet(f"{out}/quarantine").collect()] == rejected


def test_records_become_a_typed_table(spark, scratch):
    out = run("records", ["scores"], scratch, "fields=id string, name string, course string, score int")
    table = spark.read.parquet(out)
    assert table.schema.simpleString() == "struct<id:string,name:string,course:string,score:int>"
    assert sorted((r.id, r.score) for r in table.collect()) == [("s1", 7), ("s1", 9), ("s2", 5)]


def test_unknown_orders_are_refused(spark, scratch):
    with pytest.raises(ValueError):
        run("score_secondary_sort", ["scores"], scratch, "order=down")
