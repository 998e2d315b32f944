"""Reading a folder of plain and compressed text files."""

from __future__ import annotations

import bz2
import gzip
import os

from linetally import jobs
from linetally.sources.text import read_keys, read_lines, read_records, read_text_folder, split_records


def write(path, data: bytes, opener=open):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with opener(path, "wb") as f:
        f.write(data)


def test_folder_of_plain_and_compressed_files(spark, scratch):
    root = os.path.join(scratch, "in")
    write(os.path.join(root, "a", "one.txt"), "x y\n\n  padded \nlast\r\n".encode())
    write(os.path.join(root, "a", "two.txt.gz"), "中文\nsecond\n".encode(), gzip.open)
    write(os.path.join(root, "b", "three.txt.bz2"), "only\r".encode(), bz2.open)
    got = sorted(tuple(r) for r in read_text_folder(spark, root).collect())
    assert got == [("a/one.txt", 1, "x y"), ("a/one.txt", 2, ""), ("a/one.txt", 3, "  padded "),
                   ("a/one.txt", 4, "last"), ("a/two.txt", 1, "中文"), ("a/two.txt", 2, "second"),
                   ("b/three.txt", 1, "only")]


def test_line_numbers_across_many_splits(spark, scratch):
    root = os.path.join(scratch, "big")
    lines = [f"line {i} " + "x" * (i % 50) for i in range(20_000)]
    write(os.path.join(root, "f.txt"), ("\n".join(lines) + "\n").encode())
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        df = read_text_folder(spark, root)
        got = sorted((r.line_no, r.line) for r in df.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert got == [(i + 1, line) for i, line in enumerate(lines)]


def test_read_keys_whole_lines_and_fields(spark, scratch):
    path = os.path.join(scratch, "keys.txt")
    write(path, "a\na\n\n A\ns1\tx\ty\tz\ns2\tx\ty\n".encode())
    assert sorted(r.key for r in read_keys(spark, path).collect()) == ["", " A", "a", "s1\tx\ty\tz", "s2\tx\ty"]
    assert [r.key for r in read_keys(spark, path, field=0, arity=4).collect()] == ["s1"]


def test_read_lines_keeps_blank_lines(spark, scratch):
    path = os.path.join(scratch, "l.txt")
    write(path, b"a\n\nb\n")
    assert [r.line for r in read_lines(spark, path).collect()] == ["a", "", "b"]


def test_read_records_types_and_bad_lines(spark, scratch):
    import pytest
    path = os.path.join(scratch, "scores.txt")
    write(path, "s1\tA\tm\t90\ns2\tB\tm\tNA\ns3\tC\tm\nshort\n".encode())
    names = ("student_id", "name", "course_name", "score")
    got = read_records(spark, path, names, types={"score": "int"})
    assert [tuple(r) for r in got.collect()] == [("s1", "A", "m", 90)]
    with pytest.raises(Exception):
        read_records(spark, path, names, types={"score": "int"}, on_bad="fail").collect()


def test_records_and_rejects_come_from_one_parse(spark, scratch):
    root = os.path.join(scratch, "scores")
    write(os.path.join(root, "a b", "1+1.txt"), "s1\tA\tm\t 7\ns1\tA\tm\t007\r\ns1\t\"\\\tm\t９０\n\n".encode())
    write(os.path.join(root, "two.txt"), "s2\t\tm\t-3\rs2\t\tm\t-3\ns2\tB\tm\t9999999999\nshort\n".encode())
    records, rejects = split_records(spark, root, ("id", "line", "valid", "score"), types={"score": "int"})
    assert sorted(map(tuple, records.collect())) == [
        ("a b/1+1.txt", "s1", '"\\', "m", 90), ("a b/1+1.txt", "s1", "A", "m", 7), ("two.txt", "s2", "", "m", -3), ("two.txt", "s2", "", "m", -3)]
    assert sorted(map(tuple, rejects.collect())) == [
        ("a b/1+1.txt", ""), ("a b/1+1.txt", "s1\tA\tm\t 7"), ("two.txt", "s2\tB\tm\t9999999999"), ("two.txt", "short")]


def test_record_job_reports_malformed_lines(spark, scratch):
    write(os.path.join(scratch, "in", "x.txt"), b"1\t2.5\n2\t 3.5\n")
    jobs.run_records(spark, [f"{scratch}/in"], f"{scratch}/out", "id bigint, size double", bad="quarantine")
    assert [tuple(r) for r in spark.read.parquet(f"{scratch}/out/typed").collect()] == [("x.txt", 1, 2.5)]
    assert [tuple(r) for r in spark.read.parquet(f"{scratch}/out/quarantine").collect()] == [("x.txt", "2\t 3.5")]
