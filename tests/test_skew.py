"""A key holding a third of all rows: results stay exact and per-key work is
combined before the shuffle."""

from __future__ import annotations

import random

from linetally.plans import reports, scores
from tests.landed import landed


def skewed_scores(n: int = 6000, seed: int = 11) -> list[str]:
    # Made-up score lines for the test; the walk-in id s0 holds a third of them.
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        sid = "s0" if i % 3 == 0 else f"s{rnd.randint(1, 200)}"
        out.append(f"{sid}\tN{rnd.randint(0, 3)}\tc{rnd.randint(0, 9)}\t{rnd.randint(-5, 105)}")
    return out


def test_best_record_of_a_hot_key(spark):
    lines = skewed_scores()
    got = {r.student_id: (r.score, r.name, r.course_name)
           for r in scores.best_records(landed(spark, lines).repartition(8)).collect()}
    want = {}
    for line in lines:
        sid, name, course, score = line.split("\t")
        key = (-int(score), name, course)
        if sid not in want or key < want[sid]:
            want[sid] = key
    assert got == {sid: (-k[0], k[1], k[2]) for sid, k in want.items()}


def test_class_statistics_pre_aggregate_the_hot_key(spark):
    lines = skewed_scores()
    students = [f"s{i}\tN\tc1\tK{i % 4}" for i in range(0, 201)] + ["s0\tN\tc2\tK1", "s0\tN\tc3\tK2"]
    df = reports.class_statistics(landed(spark, lines), landed(spark, students, first_id=100_000))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "partial_sum" in plan
    per_student = {}
    for line in lines:
        sid, _, _, score = line.split("\t")
        n, total = per_student.get(sid, (0, 0))
        per_student[sid] = (n + 1, total + int(score))
    classes = {}
    for line in students:
        sid, _, _, cls = line.split("\t")
        classes.setdefault(cls, set()).add(sid)
    for r in df.collect():
        members = [s for s in classes[r.class_name] if s in per_student]
        assert r.students == len(members)
        assert r.n == sum(per_student[s][0] for s in members)
        assert r.total == sum(per_student[s][1] for s in members)
