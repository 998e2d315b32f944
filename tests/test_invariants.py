"""Laws that hold for any input: totals add up, splits cover their input,
results do not depend on how the input is partitioned."""

from __future__ import annotations

from pyspark.sql import functions as F

from linetally.operators.records import replace_values
from linetally.operators.tokens import explode_tokens
from linetally.plans import prose, scores, students, tokens
from linetally.plans.common import token_input, valid_students
from linetally.sources.landed import read_table


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_results_do_not_depend_on_partitioning(spark, odd_dir):
    prose_df = read_table(spark, odd_dir, "prose_lines")
    token_df = read_table(spark, odd_dir, "token_lines")
    score_df = read_table(spark, odd_dir, "score_lines")
    assert same(prose.count_words(prose_df), prose.count_words(prose_df.repartition(11)))
    assert same(tokens.count_tokens(token_df), tokens.count_tokens(token_df.repartition(3, "file_path")))
    assert same(scores.best_records(score_df), scores.best_records(score_df.repartition(5)))


def test_counts_sum_to_totals(spark, odd_dir):
    prose_df = read_table(spark, odd_dir, "prose_lines")
    token_df = read_table(spark, odd_dir, "token_lines")
    words = prose.count_words(prose_df).agg(F.sum("count")).first()[0]
    per_file = prose.count_words_per_file(prose_df).agg(F.sum("count")).first()[0]
    wc = prose.file_statistics(prose_df).agg(F.sum("words")).first()[0]
    assert words == per_file == wc
    lines = prose.count_lines(prose_df).first()[0]
    assert prose.line_frequencies(prose_df).agg(F.sum("count")).first()[0] == lines
    assert tokens.count_tokens(token_df).agg(F.sum("count")).first()[0] == explode_tokens(token_input(token_df)).count()


def test_semi_and_anti_join_partition_valid_students(spark, odd_dir):
    st = read_table(spark, odd_dir, "student_lines")
    loc = read_table(spark, odd_dir, "location_lines")
    fields = ["student_id", "name", "course_id", "class_name"]
    valid = valid_students(st).select(*fields)
    from linetally.operators.records import keep_keys
    from linetally.plans.common import location_keys
    kept = keep_keys(valid_students(st), location_keys(loc), "student_id").select(*fields)
    lacking = students.students_lacking_location(st, loc)
    assert same(kept.unionByName(lacking), valid)


def test_sorted_output_keeps_the_multiset(spark, odd_dir):
    score_df = read_table(spark, odd_dir, "score_lines")
    from linetally.plans.common import valid_scores
    rows = valid_scores(score_df)
    ordered = scores.ordered_scores(rows)
    assert same(ordered.drop("seq"), rows.drop("line_id"))
    assert ordered.agg(F.min("seq"), F.max("seq"), F.count_distinct("seq")).first() == (1, rows.count(), rows.count())


def test_replace_values_twice_changes_nothing(spark, odd_dir):
    st = valid_students(read_table(spark, odd_dir, "student_lines"))
    once = replace_values(st, "class_name", "计算机*班", "计算机科学与技术*班")
    twice = replace_values(once, "class_name", "计算机*班", "计算机科学与技术*班")
    assert same(once, twice)
