"""Bounded-memory summaries checked against brute force on built data."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from linetally.operators.approx import approx_distinct, bernoulli_keep, heavy_hitters
from linetally.plans import prose, scores
from tests.landed import landed


def skewed_words(n_words: int, seed: int = 3) -> list[str]:
    rnd = random.Random(seed)
    vocab = [f"w{i}" for i in range(3000)]
    weights = [1.0 / (i + 1) ** 1.1 for i in range(len(vocab))]
    return rnd.choices(vocab, weights, k=n_words)


def test_heavy_hitters_error_bound(spark):
    words = skewed_words(60_000)
    df = spark.createDataFrame([(w,) for w in words], "token string").repartition(6)
    tracked = 384
    found = {r.token: r.est_count for r in heavy_hitters(df, "token", 384, tracked).collect()}
    true = {}
    for w in words:
        true[w] = true.get(w, 0) + 1
    bound = 3.5 * len(words) / tracked
    for w, c in true.items():
        assert abs(found[w] - c) <= bound if w in found else c <= bound
    assert set(found) <= set(true)


def test_an_empty_id_counts_as_a_value(spark):
    df = spark.createDataFrame([("",), ("",)], "id string")
    assert approx_distinct(df, "id").first()[0] == 1.0


def test_top_words_report_rule(spark):
    lines = [" ".join(skewed_words(20, seed=i)) for i in range(1500)]
    df = landed(spark, lines)
    got = {r.token: r.est_count for r in prose.estimate_top_words(df).collect()}
    exact = {r.token: r["count"] for r in prose.count_words(df).collect()}
    n = sum(exact.values())
    for w, c in exact.items():
        if c >= 0.001 * n:
            assert w in got
        if c < 0.0005 * n:
            assert w not in got
    for w, est in got.items():
        assert abs(est - exact[w]) <= 0.0005 * n


def test_distinct_estimate_within_two_percent(spark):
    lines = [" ".join(f"t{(i * 7919 + j) % 50000}" for j in range(10)) for i in range(8000)]
    df = landed(spark, lines)
    est = prose.estimate_distinct_words(df).first()[0]
    exact = prose.count_distinct_words(df).first()[0]
    assert abs(est - exact) / exact < 0.02


def test_sample_rate_and_stability(spark):
    df = spark.range(200_000).withColumnRenamed("id", "line_id")
    kept = df.where(bernoulli_keep(F.col("line_id"), 0.01))
    n = kept.count()
    assert abs(n - 2000) <= 4 * math.sqrt(2000) + 5
    assert sorted(r[0] for r in kept.limit(50).collect()) == sorted(r[0] for r in kept.limit(50).collect())
    again = df.repartition(13).where(bernoulli_keep(F.col("line_id"), 0.01))
    assert again.exceptAll(kept).count() == 0


def test_median_rank_error(spark):
    rnd = random.Random(5)
    values = [rnd.randint(-5, 105) for _ in range(5000)]
    lines = [f"s{i % 50}\tN\t{'数学' if i % 3 else 'Math'}\t{v}" for i, v in enumerate(values)]
    got = {r.course_name: (r.n, r.median_score) for r in scores.course_medians(landed(spark, lines)).collect()}
    for course in ("数学", "Math"):
        vs = sorted(v for i, v in enumerate(values) if ('数学' if i % 3 else 'Math') == course)
        n, m = got[course]
        assert n == len(vs)
        target = math.ceil(n / 2)
        assert any(v == m and abs(p + 1 - target) <= 0.01 * n + 1 for p, v in enumerate(vs))


def test_registered_sketches_on_odd_tables(spark, odd_dir):
    from linetally.plans import students
    from linetally.plans.common import VALID_SCORES_SQL, valid_scores
    from linetally.sources.landed import read_table
    from tests.compare import duckdb_frame

    est = {r.class_name: r.students for r in students.approx_distinct_students_per_class(spark, odd_dir).collect()}
    exact = {r.class_name: r.students for r in students.class_sizes(spark, odd_dir).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[c] - exact[c]) <= 0.05 * exact[c] for c in exact)

    got = {r.course_name: (r.n, r.median_score) for r in scores.approx_score_median_per_course(spark, odd_dir).collect()}
    lists = duckdb_frame(odd_dir, f"SELECT course_name, list(score ORDER BY score) FROM ({VALID_SCORES_SQL}) GROUP BY 1")
    for course, values in lists.itertuples(index=False, name=None):
        n, m = got[course]
        assert n == len(values)
        target = math.ceil(n / 2)
        assert any(v == m and abs(p + 1 - target) <= 0.01 * n + 1 for p, v in enumerate(values))

    sample = scores.sample_score_lines(spark, odd_dir)
    valid = valid_scores(read_table(spark, odd_dir, "score_lines"))
    m = valid.count()
    k = sample.count()
    assert abs(k - 0.01 * m) <= 4 * math.sqrt(0.01 * m) + 5
    assert sample.select("line_id").distinct().count() == k
    assert sample.exceptAll(valid.select(*sample.columns)).count() == 0

    top = {r.token: r.est_count for r in prose.approx_top_words(spark, odd_dir).collect()}
    counts = {r.token: r["count"] for r in prose.word_count(spark, odd_dir).collect()}
    n_words = sum(counts.values())
    assert all(w in top for w, c in counts.items() if c >= 0.001 * n_words)
    assert all(counts[w] >= 0.0005 * n_words and abs(e - counts[w]) <= 0.0005 * n_words for w, e in top.items())
    distinct = prose.approx_distinct_words(spark, odd_dir).first()[0]
    assert abs(distinct - len(counts)) <= 0.02 * len(counts)
