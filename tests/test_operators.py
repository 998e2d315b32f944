"""Generic operators on small built inputs."""

from __future__ import annotations

import bz2
import glob
import os

from pyspark.sql import functions as F

from linetally.operators.ordering import top_k, with_sequence
from linetally.sources.sinks import write_compressed
from linetally.sources.text import read_records


def test_read_records_truncating_extra_fields(spark, scratch):
    path = os.path.join(scratch, "s.txt")
    with open(path, "w", encoding="utf-8") as f:
        # Made-up student lines for the test.
        f.write("s1\tA\tc1\tK\textra\ns2\tB\tc1\n\t\t\t\ns3\tC\tc2\tL\n")
    names = ("student_id", "name", "course_id", "class_name")
    strict = sorted(tuple(r) for r in read_records(spark, path, names).collect())
    loose = sorted(tuple(r) for r in read_records(spark, path, names, extra="truncate").collect())
    assert strict == [("s3", "C", "c2", "L")]
    assert loose == [("s1", "A", "c1", "K"), ("s3", "C", "c2", "L")]


def test_write_compressed_round_trip(spark, scratch):
    df = spark.createDataFrame([("b", 2), ("a", 1), ("a\tb", 3)], "token string, count bigint")
    out = write_compressed(df, os.path.join(scratch, "c"), order=["token"])
    text = b"".join(bz2.open(p).read() for p in sorted(glob.glob(os.path.join(out, "part-*.bz2"))))
    assert text.decode("utf-8").split("\n")[:-1] == ["a\t1", "a\tb\t3", "b\t2"]


def test_with_sequence_per_group_restarts(spark):
    rows = [(g, v) for g in ("x", "y") for v in (5, 3, 9, 3)]
    df = spark.createDataFrame(rows, "g string, v int").repartition(3)
    got = sorted((r.g, r.seq, r.v) for r in with_sequence(df, [F.col("v").desc()], group=["g"]).collect())
    assert got == [("x", 1, 9), ("x", 2, 5), ("x", 3, 3), ("x", 4, 3), ("y", 1, 9), ("y", 2, 5), ("y", 3, 3),
                   ("y", 4, 3)]


def test_top_k_ranks_with_ties_broken_by_key(spark):
    df = spark.createDataFrame([("b", 2), ("a", 2), ("c", 5), ("d", 1)], "token string, count bigint")
    got = [tuple(r) for r in top_k(df, 3, [F.col("count").desc(), F.col("token")]).orderBy("rank").collect()]
    assert [(r[-1], r[0]) for r in got] == [(1, "c"), (2, "a"), (3, "b")]


def test_large_rows_are_put_in_order_by_many_small_tasks(spark):
    settings = {"spark.sql.shuffle.partitions": "40", "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false"}
    before = {key: spark.conf.get(key) for key in [*settings, "spark.sql.adaptive.advisoryPartitionSizeInBytes"]}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        rows = spark.range(400_000).select(F.sha2(F.col("id").cast("string"), 512).alias("v"))
        ordered = with_sequence(rows, ["v"])
        assert len(ordered.inputFiles()) > 2
        assert spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes") == before["spark.sql.adaptive.advisoryPartitionSizeInBytes"]
        assert ordered.agg(F.min("seq"), F.max("seq"), F.countDistinct("seq")).first()[:] == (1, 400_000, 400_000)
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
