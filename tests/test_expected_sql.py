"""Every job with expected-result SQL returns the same rows as DuckDB running that SQL
over the same Parquet tables (the small scale and the odd tables)."""

from __future__ import annotations

import pytest

from linetally.plans import daily, histories, landing, pairs, prose, reports, school, scores, students, tokens, wording
from tests.compare import assert_same_rows

JOBS = [
    (prose, "word_count"), (prose, "top_words"), (prose, "top_words_per_file"), (prose, "word_count_per_file"), (prose, "word_count_per_day"),
    (prose, "wc_per_file"), (prose, "char_count"), (prose, "distinct_word_count"), (prose, "line_count"),
    (prose, "line_frequency"), (prose, "word_length_histogram"),
    (tokens, "token_count"), (tokens, "top_tokens"), (tokens, "token_count_excluding"), (tokens, "blacklist_keys"),
    (tokens, "blacklist_hits"), (tokens, "numeric_sum"), (tokens, "numeric_avg"),
    (tokens, "numeric_stats_per_file"), (tokens, "token_class_count"), (tokens, "token_class_per_file"),
    (students, "validate_students"), (students, "validate_locations"), (students, "whitelist_keys"),
    (students, "whitelist_students"), (students, "students_without_location"), (students, "class_projection"),
    (students, "class_rename"), (students, "class_rename_literal"), (students, "class_sizes"),
    (students, "class_roster"), (students, "dedup_students_by_key"), (students, "name_conflicts"),
    (students, "class_changes"), (students, "current_location"), (students, "students_per_province"),
    (students, "sort_students_by_id"), (students, "duplicate_lines_across_files"),
    (students, "union_line_count"), (students, "union_line_frequency"),
    (scores, "validate_scores"), (scores, "course_score_stats"), (scores, "student_avg_score"),
    (scores, "best_score_per_student"), (scores, "course_toppers"), (scores, "score_histogram"),
    (scores, "busiest_students"), (scores, "orphan_scores"), (scores, "whitelisted_score_report"),
    (scores, "score_secondary_sort"), (scores, "score_sharded_sort"), (scores, "score_shard_sizes"),
    (scores, "reject_rate_per_file"),
    (landing, "late_file_report"), (landing, "replayed_lines"), (landing, "file_completeness"),
    (reports, "class_score_stats"), (reports, "province_score_stats"), (reports, "token_count_per_file"),
    (reports, "score_trend_per_day"), (reports, "late_line_share_per_day"),
    (reports, "rejects_by_reason"), (reports, "token_count_per_day"),
    (reports, "record_rejects_by_reason"),
    (histories, "scores_with_class_at_time"), (histories, "student_class_history"),
    (school, "student_profile"), (school, "class_ranking"), (school, "score_totals_by_level"),
    (wording, "word_tfidf_per_file"), (wording, "mask_blocked_words"),
    (pairs, "frequent_token_pairs"), (pairs, "likely_same_student"),
]
WRITING_JOBS = [
    (tokens, "token_count_compressed", tokens.TOKEN_COUNT_SQL),
    (students, "students_tsv_roundtrip", students.STUDENTS_TSV_ROUNDTRIP_SQL),
    (scores, "route_by_name", scores.ROUTE_BY_NAME_SQL),
    (daily, "word_count_incremental_merge", daily.WORD_COUNT_INCREMENTAL_MERGE_SQL),
    (daily, "roster_upsert", daily.ROSTER_UPSERT_SQL),
]


@pytest.mark.parametrize("module,name", JOBS, ids=[n for _, n in JOBS])
def test_small_tables(spark, small_dir, module, name):
    assert_same_rows(getattr(module, name)(spark, small_dir), small_dir, getattr(module, name.upper() + "_SQL"))


@pytest.mark.parametrize("module,name", JOBS, ids=[n for _, n in JOBS])
def test_odd_tables(spark, odd_dir, module, name):
    assert_same_rows(getattr(module, name)(spark, odd_dir), odd_dir, getattr(module, name.upper() + "_SQL"))


@pytest.mark.parametrize("module,name,sql", WRITING_JOBS, ids=[n for _, n, _ in WRITING_JOBS])
def test_writing_jobs_on_odd_tables(spark, odd_dir, module, name, sql):
    assert_same_rows(getattr(module, name)(spark, odd_dir), odd_dir, sql)
