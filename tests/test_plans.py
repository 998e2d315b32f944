"""Physical plan properties the jobs rely on at scale."""

from __future__ import annotations

from linetally.plans import prose, scores, students, tokens


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_word_count_combines_before_the_shuffle(spark, small_dir):
    plan = plan_text(prose.word_count(spark, small_dir))
    assert "partial_count" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scans_read_only_needed_columns_and_push_the_null_filter(spark, small_dir):
    plan = plan_text(prose.word_count(spark, small_dir))
    assert "ReadSchema: struct<line_id:bigint,line:string>" in plan
    assert "IsNotNull(line)" in plan


def test_score_statistics_stay_in_the_jvm(spark, small_dir):
    for df in (scores.course_score_stats(spark, small_dir), scores.best_score_per_student(spark, small_dir),
               students.class_sizes(spark, small_dir), tokens.token_count_excluding(spark, small_dir)):
        plan = plan_text(df)
        assert "Python" not in plan
        assert "partial_" in plan


def test_best_record_is_an_aggregate_not_a_window(spark, small_dir):
    plan = plan_text(scores.best_score_per_student(spark, small_dir))
    assert "Window" not in plan


def test_idempotent_aggregates_skip_the_replay_shuffle(spark, small_dir):
    # class sizes and latest locations do not change when a row repeats,
    # so no shuffle on line_id is planned.
    for df in (students.class_sizes(spark, small_dir), students.current_location(spark, small_dir)):
        assert "hashpartitioning(line_id" not in plan_text(df)


def test_day_selection_is_pushed_into_the_scan(spark, small_dir):
    import datetime as dt

    from linetally.plans.daily import landed_on
    from linetally.sources.landed import read_table
    df = read_table(spark, small_dir, "prose_lines").where(landed_on(dt.date(2026, 3, 5)))
    plan = plan_text(df)
    assert "GreaterThanOrEqual(landed_at" in plan and "LessThan(landed_at" in plan
