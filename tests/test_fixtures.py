"""Small hand-built inputs with expected results for the core jobs."""

from __future__ import annotations

from linetally.plans import prose, scores, students, tokens
from tests.landed import landed, rows


def test_word_count(spark):
    df = landed(spark, ["hello world", "  hello\tSpark ", "", "Hello world,", None])
    got = dict(rows(prose.count_words(df)))
    assert got == {"hello": 2, "world": 1, "Spark": 1, "Hello": 1, "world,": 1}


def test_replayed_line_counts_once(spark):
    first = landed(spark, ["a b", "b"])
    replay = landed(spark, ["a b"], first_id=1)
    assert dict(rows(prose.count_words(first.unionByName(replay)))) == {"a": 1, "b": 2}


def test_char_count(spark):
    df = landed(spark, ["12132454f jfhg", "", "中😀"])
    got = dict(rows(prose.count_chars(df)))
    assert got == {"1": 2, "2": 2, "3": 1, "4": 2, "5": 1, "f": 2, " ": 1, "j": 1, "h": 1, "g": 1,
                   "中": 1, "😀": 1}


TOKENS = ["a,b,1,22,中文", "a,,007,-5,3.5,,", "", ",,", " a,a1,中,5", "a,b,1,22,中文"]
BLACKLIST = ["a", "a", "中文", "zzz", ""]


def test_token_count(spark):
    got = dict(rows(tokens.count_tokens(landed(spark, TOKENS))))
    assert got == {"a": 3, "b": 2, "1": 2, "22": 2, "中文": 2, "": 2, "007": 1, "-5": 1, "3.5": 1,
                   " a": 1, "a1": 1, "中": 1, "5": 1}


def test_token_count_excluding(spark):
    got = dict(rows(tokens.count_tokens_excluding(landed(spark, TOKENS), landed(spark, BLACKLIST))))
    assert got == {"b": 2, "1": 2, "22": 2, "007": 1, "-5": 1, "3.5": 1, " a": 1, "a1": 1, "中": 1, "5": 1}


def test_blacklist_hits_and_law(spark):
    df, bl = landed(spark, TOKENS), landed(spark, BLACKLIST)
    hits = dict(rows(tokens.count_blacklist_hits(df, bl)))
    assert hits == {"a": 3, "中文": 2, "zzz": 0, "": 2}
    kept = sum(c for _, c in rows(tokens.count_tokens_excluding(df, bl)))
    total = sum(c for _, c in rows(tokens.count_tokens(df)))
    assert kept + sum(hits.values()) == total


def test_token_classes_and_numbers(spark):
    df = landed(spark, TOKENS)
    assert dict(rows(tokens.count_token_classes(df))) == {"numeric": 6, "alpha": 5, "chinese": 3}
    assert rows(tokens.sum_numeric(df)) == [(58,)]
    assert rows(tokens.mean_numeric(df)) == [(9,)]


def test_numeric_on_empty_input_gives_no_row(spark):
    df = landed(spark, ["a,b", ""])
    assert rows(tokens.sum_numeric(df)) == []
    assert rows(tokens.mean_numeric(df)) == []


def test_line_count_and_frequency(spark):
    df = landed(spark, TOKENS)
    assert rows(prose.count_lines(df)) == [(6,)]
    assert dict(rows(prose.line_frequencies(df))) == {"a,b,1,22,中文": 2, "a,,007,-5,3.5,,": 1, "": 1, ",,": 1,
                                                      " a,a1,中,5": 1}
    assert rows(prose.count_lines(landed(spark, [None]))) == [(0,)]


# Made-up student, location and score records (names included) for the tests.
STUDENTS = ["s1\t张一\tc1\t计算机1班", "s2\t李二\tc1\t软件2班", "s1\t张一\tc2\t计算机1班",
            "s10\t王十\tc3\t计算机*班", "s3\t\tc2\t计算机科学与技术3班\t", "s4\t赵四\tc1\t",
            "s5\t钱五\tc1\t软件1班\textra", ""]
LOCATIONS = ["s1\t河北\t石家庄\t长安区", "s1\t北京\t北京\t海淀区", "s2\t河北\t保定",
             "s5\t山东\t济南\t历下区", "s9\t山西\t太原\t小店区", ""]


def test_validation_separates_rejects(spark):
    v = students.validated(landed(spark, STUDENTS), ("student_id", "name", "course_id", "class_name"))
    rejects = sorted(STUDENTS[i] for i, r in enumerate(sorted(v.collect(), key=lambda r: r.line_id)) if not r.valid)
    assert rejects == sorted(["s4\t赵四\tc1\t", "s5\t钱五\tc1\t软件1班\textra", ""])


def test_whitelist_keys_and_filter(spark):
    st, loc = landed(spark, STUDENTS), landed(spark, LOCATIONS)
    assert rows(students.location_keys(loc)) == [("s1",), ("s5",), ("s9",)]
    got = rows(students.students_with_location(st, loc))
    assert got == [("s1", "张一", "c1", "计算机1班"), ("s1", "张一", "c2", "计算机1班"), ("s5", "钱五", "c1", "软件1班")]


def test_whitelist_and_anti_join_cover_all_valid_students(spark):
    st, loc = landed(spark, STUDENTS), landed(spark, LOCATIONS)
    kept = rows(students.students_with_location(st.where("line_id != 7"), loc))
    lacking = rows(students.students_lacking_location(st, loc))
    from linetally.plans.common import valid_students
    assert sorted(kept + lacking) == rows(valid_students(st).select("student_id", "name", "course_id", "class_name"))


def test_rename_and_projection(spark):
    st = landed(spark, STUDENTS)
    assert rows(students.renamed_classes(st)) == [
        ("s1", "计算机科学与技术1班"), ("s1", "计算机科学与技术1班"), ("s10", "计算机科学与技术*班"),
        ("s2", "软件2班"), ("s3", "计算机科学与技术3班")]


def test_dedup_by_key(spark):
    got = rows(students.smallest_record_per_student(landed(spark, STUDENTS)))
    assert got == [("s1", "张一", "c1", "计算机1班"), ("s10", "王十", "c3", "计算机*班"), ("s2", "李二", "c1", "软件2班"),
                   ("s3", "", "c2", "计算机科学与技术3班")]


SCORES = ["s2\t李二\t语文\t70", "s1\t张一\t数学\t9", "s1\t张一\t语文\t100", "s1\t张一\t英语\t85",
          "s10\t王十\t数学\t60", "s2\t李二\t数学\t70", "s3\t张一\t数学\t007", "s4\t赵四\t数学"]


def test_secondary_sort_order_and_seq(spark):
    got = [tuple(r) for r in scores.ordered_scores(
        __import__("linetally.plans.common", fromlist=["valid_scores"]).valid_scores(landed(spark, SCORES))
    ).orderBy("seq").collect()]
    assert got == [(1, "s1", "张一", "语文", 100), (2, "s1", "张一", "英语", 85), (3, "s1", "张一", "数学", 9),
                   (4, "s10", "王十", "数学", 60), (5, "s2", "李二", "数学", 70), (6, "s2", "李二", "语文", 70),
                   (7, "s3", "张一", "数学", 7)]


def test_best_record_per_student(spark):
    got = rows(scores.best_records(landed(spark, SCORES)))
    assert got == [("s1", "张一", "语文", 100), ("s10", "王十", "数学", 60), ("s2", "李二", "数学", 70),
                   ("s3", "张一", "数学", 7)]


def test_sharded_order(spark):
    got = [tuple(r) for r in scores.sharded_in_order(landed(spark, SCORES)).orderBy("shard", "seq").collect()]
    assert got == [(0, 1, "s1", "张一", "语文", 100), (0, 2, "s1", "张一", "英语", 85), (0, 3, "s1", "张一", "数学", 9),
                   (0, 4, "s10", "王十", "数学", 60), (0, 5, "s3", "张一", "数学", 7),
                   (1, 1, "s2", "李二", "数学", 70), (1, 2, "s2", "李二", "语文", 70)]


def test_sequence_is_independent_of_partitioning(spark):
    from linetally.plans.common import valid_scores
    df = landed(spark, SCORES * 5)
    a = [tuple(r) for r in scores.ordered_scores(valid_scores(df, once=False)).orderBy("seq").collect()]
    b = [tuple(r) for r in scores.ordered_scores(valid_scores(df.repartition(7), once=False)).orderBy("seq").collect()]
    assert a == b and [r[0] for r in a] == list(range(1, 36))


def test_valid_and_rejects_cover_every_row(spark):
    from linetally.operators.records import STUDENT_FIELDS, validate_records
    df = landed(spark, STUDENTS + [None])
    good, bad = validate_records(df, STUDENT_FIELDS, keep=("line_id",))
    assert good.count() + bad.count() == len(STUDENTS) + 1
    assert sorted(r.line_id for r in bad.collect()) == [6, 7, 8, 9]


def test_key_filters_ignore_null_and_repeated_keys(spark):
    from linetally.operators.records import drop_keys, keep_keys
    df = spark.createDataFrame([("s1", 1), ("s2", 2), (None, 3), ("s1", 4)], "student_id string, v int")
    keys = spark.createDataFrame([("s1",), ("s1",), (None,)], "key string")
    assert sorted(r.v for r in keep_keys(df, keys, "student_id").collect()) == [1, 4]
    assert sorted(r.v for r in drop_keys(df, keys, "student_id").collect()) == [2, 3]
