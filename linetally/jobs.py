"""File-to-file jobs: read input locations, compute, write text output.

Every job refuses an existing output folder, writes all-or-nothing (see
:mod:`linetally.sources.sinks`) and can be rerun after a failure.  Inputs are
landed tables in Parquet, or raw text files/folders (``input_format="text"``),
which are turned into landed rows with one id per physical line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from linetally.operators.records import STUDENT_FIELDS, replace_values
from linetally.plans import prose, scores, students, tokens
from linetally.plans.common import valid_scores, valid_students
from linetally.sources.sinks import publish, tsv_line, write_lines, write_tsv
from linetally.sources.text import read_records, split_records


def load_lines(spark: SparkSession, path: str, input_format: str = "parquet") -> DataFrame:
    """A landed table, or text files read as one landed row per line."""
    if input_format == "parquet":
        return spark.read.parquet(path)
    if input_format != "text":
        raise ValueError("input_format must be 'parquet' or 'text'")
    raw = spark.read.option("recursiveFileLookup", "true").text(path)
    return raw.select(F.monotonically_increasing_id().alias("line_id"),
                      F.col("_metadata.file_path").alias("file_path"),
                      F.lit(None).cast("int").alias("line_no"),
                      F.lit(None).cast("timestamp").alias("written_at"),
                      F.lit(None).cast("timestamp").alias("landed_at"),
                      F.make_valid_utf8("value").alias("line"))


def _counts(df: DataFrame, output: str, key: str = "token", compression: str | None = None) -> str:
    return write_tsv(df, output, [key, "count"], order=[key], compression=compression)


def _scalar(df: DataFrame, output: str) -> str:
    return write_lines(df.coalesce(1), output, F.col(df.columns[0]).cast("string"))


def run_word_count(spark, inputs, output, input_format="parquet", **_):
    """Write 'word TAB count' lines in word order."""
    return _counts(prose.count_words(load_lines(spark, inputs[0], input_format)), output)


def run_char_count(spark, inputs, output, input_format="parquet", **_):
    """Write 'char TAB count' lines in character order."""
    return _counts(prose.count_chars(load_lines(spark, inputs[0], input_format)), output)


def run_line_count(spark, inputs, output, input_format="parquet", **_):
    """Write one line: the number of distinct non-null lines."""
    return _scalar(prose.count_lines(load_lines(spark, inputs[0], input_format)), output)


def run_line_frequency(spark, inputs, output, input_format="parquet", **_):
    """Write 'line TAB count' lines verbatim (tabs inside lines unquoted) in line order."""
    return _counts(prose.line_frequencies(load_lines(spark, inputs[0], input_format)), output, key="line")


def run_token_count(spark, inputs, output, input_format="parquet", codec=None, **_):
    """Write 'token TAB count' lines in token order, optionally compressed with ``codec``."""
    return _counts(tokens.count_tokens(load_lines(spark, inputs[0], input_format)), output, compression=codec)


def run_token_count_excluding(spark, inputs, output, input_format="parquet", **_):
    """Inputs: token lines, blacklist lines.  Write the remaining 'token TAB count' lines."""
    lines, blacklist = (load_lines(spark, p, input_format) for p in inputs[:2])
    return _counts(tokens.count_tokens_excluding(lines, blacklist), output)


def run_token_class_count(spark, inputs, output, input_format="parquet", **_):
    """Write 'class TAB count' lines in class order."""
    return _counts(tokens.count_token_classes(load_lines(spark, inputs[0], input_format)), output, key="token_class")


def run_numeric_sum(spark, inputs, output, input_format="parquet", **_):
    """Write one line: the sum of all-digit tokens (no line when there are none)."""
    return _scalar(tokens.sum_numeric(load_lines(spark, inputs[0], input_format)), output)


def run_numeric_avg(spark, inputs, output, input_format="parquet", **_):
    """Write one line: the truncated mean of all-digit tokens (no line when there are none)."""
    return _scalar(tokens.mean_numeric(load_lines(spark, inputs[0], input_format)), output)


def run_union_line_count(spark, inputs, output, input_format="parquet", **_):
    """Lines of both inputs together; each input's replays count once."""
    first, second = (load_lines(spark, p, input_format) for p in inputs[:2])
    ids = [df.where(F.col("line").isNotNull()).select("line_id").distinct() for df in (first, second)]
    total = ids[0].unionByName(ids[1]).agg(F.count(F.lit(1)).alias("line_count"))
    return _scalar(total, output)


def run_union_line_frequency(spark, inputs, output, input_format="parquet", **_):
    """Write 'line TAB count' over both inputs together, in line order."""
    first, second = (load_lines(spark, p, input_format) for p in inputs[:2])
    freq = students.union_lines(first, second).groupBy("line").agg(F.count(F.lit(1)).alias("count"))
    return _counts(freq, output, key="line")


# Rows of one id are told apart by their line, so an id with very many rows fills several files.
BY_ID = ["student_id", "line_id"]


def run_whitelist_students(spark, inputs, output, input_format="parquet", **_):
    """Inputs: locations, students.  Write admitted student records in id order."""
    locations, student_lines = (load_lines(spark, p, input_format) for p in inputs[:2])
    rows = students.students_with_location(student_lines, locations, keep=("line_id",))
    return write_tsv(rows, output, list(STUDENT_FIELDS), order=BY_ID)


def run_class_projection(spark, inputs, output, input_format="parquet", **_):
    """Write 'student_id TAB class_name' of valid records in id order."""
    rows = valid_students(load_lines(spark, inputs[0], input_format))
    return write_tsv(rows, output, ["student_id", "class_name"], order=BY_ID)


def run_class_rename(spark, inputs, output, input_format="parquet", old=students.OLD_CLASS,
                     new=students.NEW_CLASS, match="wildcard", **_):
    """Write 'student_id TAB class_name' with ``old`` renamed to ``new``, in id order.

    Each ``*`` stands for any text; with ``match=literal`` it is a character like others."""
    if match not in ("wildcard", "literal"):
        raise ValueError("match must be 'wildcard' or 'literal'")
    rows = valid_students(load_lines(spark, inputs[0], input_format))
    rows = replace_values(rows, "class_name", old, new, wildcard=(match == "wildcard"))
    return write_tsv(rows, output, ["student_id", "class_name"], order=BY_ID)


def run_class_roster(spark, inputs, output, input_format="parquet", **_):
    """Inputs: students, locations.  Write distinct renamed (id, class) pairs of whitelisted students."""
    student_lines, locations = (load_lines(spark, p, input_format) for p in inputs[:2])
    return write_tsv(students.roster_of_whitelisted(student_lines, locations), output, order=["student_id"])


def run_sort_students_by_id(spark, inputs, output, input_format="parquet", **_):
    """Write valid student records in id order."""
    rows = valid_students(load_lines(spark, inputs[0], input_format)).select(*STUDENT_FIELDS)
    return write_tsv(rows, output, order=["student_id", "name", "course_id", "class_name"])


def run_students_tsv(spark, inputs, output, input_format="parquet", **_):
    """Write valid student records as strict TSV (fails without output on a line break)."""
    return students.write_students_tsv(load_lines(spark, inputs[0], input_format), output)


def write_validated(parsed: DataFrame, output: str, fields: list[str]) -> str:
    """Write ``typed/`` (valid records as Parquet) and ``quarantine/`` (line_id,
    file_path, line_no and the raw line of every other distinct line) under
    ``output``, all or nothing.  Every distinct line_id lands in exactly one."""
    parsed = parsed.persist()

    def write(frame: DataFrame, target: str) -> None:
        frame.where("valid").select("line_id", "file_path", "line_no", *fields).write.parquet(f"{target}/typed")
        frame.where(~F.col("valid")).select("line_id", "file_path", "line_no", "line") \
            .write.parquet(f"{target}/quarantine")

    try:
        return publish(parsed, output, write)
    finally:
        parsed.unpersist()


def _validated_lines(lines: DataFrame, names: tuple[str, ...], scores_: bool) -> DataFrame:
    from linetally.operators.records import parse_records, parse_scores
    from linetally.sources.landed import once_per_line_id

    keep = ("line_id", "file_path", "line_no", "line")
    parsed = parse_scores(lines, keep=keep) if scores_ else parse_records(lines, names, keep=keep)
    return once_per_line_id(parsed, "file_path", "line_no", "line", "valid", *names)


def run_validate_students(spark, inputs, output, input_format="parquet", **_):
    """Write ``typed/`` student records and ``quarantine/`` for the other lines."""
    lines = load_lines(spark, inputs[0], input_format)
    return write_validated(_validated_lines(lines, STUDENT_FIELDS, False), output, list(STUDENT_FIELDS))


def run_validate_locations(spark, inputs, output, input_format="parquet", **_):
    """Write ``typed/`` location records and ``quarantine/`` for the other lines."""
    from linetally.operators.records import LOCATION_FIELDS
    lines = load_lines(spark, inputs[0], input_format)
    return write_validated(_validated_lines(lines, LOCATION_FIELDS, False), output, list(LOCATION_FIELDS))


def run_validate_scores(spark, inputs, output, input_format="parquet", **_):
    """Write ``typed/`` score records and ``quarantine/`` for the other lines."""
    lines = load_lines(spark, inputs[0], input_format)
    return write_validated(_validated_lines(lines, scores.SCORE_FIELDS, True), output, list(scores.SCORE_FIELDS))


def _is_descending(order: str) -> bool:
    if order not in ("ascending", "descending"):
        raise ValueError("order must be 'ascending' or 'descending'")
    return order == "descending"


def run_score_secondary_sort(spark, inputs, output, input_format="parquet", order="descending", **_):
    """Write valid score records by id ascending, then by score in the given ``order``."""
    by = scores.score_order(_is_descending(order))
    rows = valid_scores(load_lines(spark, inputs[0], input_format)).select(*scores.SCORE_FIELDS)
    return write_lines(rows, output, tsv_line(*scores.SCORE_FIELDS), order=by)


def run_score_sharded_sort(spark, inputs, output, input_format="parquet", shards=2, files="one",
                           order="descending", **_):
    """Write each id-hash shard sorted (``shards`` option, default 2), scores in the given ``order``;
    ``files=many`` lets every task write its sorted range so no single task writes a whole shard."""
    return scores.write_sharded(load_lines(spark, inputs[0], input_format), output, int(shards),
                                one_file_per_shard=(files != "many"), descending=_is_descending(order))


def run_records(spark, inputs, output, fields, sep="\t", extra="reject", bad="drop", **_):
    """Turn delimited text files into a Parquet table.

    ``fields`` names the columns and their types, as in ``id string, score int``. Malformed lines are
    left out, fail the job with ``bad=fail``, or are reported with ``bad=quarantine``, which writes
    ``typed/`` records and a ``quarantine/`` of the other lines, both with the file that each line comes
    from. ``extra=truncate`` accepts lines with more fields."""
    types = {field.name: field.dataType.simpleString() for field in DataType.fromDDL(fields)}
    if bad != "quarantine":
        rows = read_records(spark, inputs[0], tuple(types), sep, types, extra, bad)
        return publish(rows, output, lambda frame, target: frame.write.parquet(target))
    records, rejects = split_records(spark, inputs[0], tuple(types), sep, types, extra)

    def write(frame: DataFrame, target: str) -> None:
        frame.write.parquet(f"{target}/typed")
        rejects.write.parquet(f"{target}/quarantine")

    return publish(records, output, write)


def run_route_by_name(spark, inputs, output, input_format="parquet", name=scores.ROUTED_NAME, **_):
    """Write records of ``name`` to ``shard=0/`` and all others to ``shard=1/``, in id order."""
    return scores.write_routed(load_lines(spark, inputs[0], input_format), output, name)


JOBS = {
    "word_count": (1, run_word_count),
    "char_count": (1, run_char_count),
    "line_count": (1, run_line_count),
    "line_frequency": (1, run_line_frequency),
    "token_count": (1, run_token_count),
    "token_count_compressed": (1, lambda spark, inputs, output, codec="bzip2", **kw:
                               run_token_count(spark, inputs, output, codec=codec, **kw)),
    "token_count_excluding": (2, run_token_count_excluding),
    "token_class_count": (1, run_token_class_count),
    "numeric_sum": (1, run_numeric_sum),
    "numeric_avg": (1, run_numeric_avg),
    "union_line_count": (2, run_union_line_count),
    "union_line_frequency": (2, run_union_line_frequency),
    "whitelist_students": (2, run_whitelist_students),
    "class_projection": (1, run_class_projection),
    "class_rename": (1, run_class_rename),
    "class_roster": (2, run_class_roster),
    "sort_students_by_id": (1, run_sort_students_by_id),
    "students_tsv": (1, run_students_tsv),
    "score_secondary_sort": (1, run_score_secondary_sort),
    "score_sharded_sort": (1, run_score_sharded_sort),
    "route_by_name": (1, run_route_by_name),
    "records": (1, run_records),
    "validate_students": (1, run_validate_students),
    "validate_locations": (1, run_validate_locations),
    "validate_scores": (1, run_validate_scores),
}


# Streaming and incremental jobs -------------------------------------------------

def _landing_schema(spark: SparkSession, folder: str):
    return spark.read.parquet(folder).schema


def _stream(spark, folder):
    from linetally.streaming.jobs import landed_stream
    return landed_stream(spark, folder, _landing_schema(spark, folder))


def run_stream(spark: SparkSession, job: str, inputs: list[str], output: str, checkpoint: str,
               once: bool = False, **options) -> None:
    """Start a streaming job over landing folder(s) of Parquet files.

    With ``once`` the job processes everything that has landed (available-now
    trigger) and stops; otherwise it runs until stopped.  Progress is kept in
    ``checkpoint``, so each run continues where the previous one stopped.
    """
    from linetally.streaming import jobs as streaming

    trigger = {"availableNow": True} if once else None
    first = _stream(spark, inputs[0])
    if job == "stream_word_count":
        query = streaming.start_word_count(first, checkpoint, output, trigger)
    elif job == "stream_line_count":
        query = streaming.start_line_count(first, checkpoint, output, trigger)
    elif job == "stream_token_count_excluding":
        query = streaming.start_token_count_excluding(first, spark.read.parquet(inputs[1]), checkpoint, output,
                                                      trigger)
    elif job == "stream_validate_scores":
        query = streaming.start_validate_scores(first, checkpoint, f"{output}/typed", f"{output}/quarantine",
                                                trigger)
    elif job == "stream_windowed_word_count":
        query = streaming.start_windowed_word_count(first, checkpoint, output, options.get("lateness"), trigger)
    elif job == "stream_watermark_word_count":
        query = streaming.start_watermark_word_count(first, checkpoint, output, options.get("lateness", "1 day"),
                                                     trigger)
    elif job == "stream_dedup_lines":
        query = streaming.start_dedup_lines(first, checkpoint, output, trigger)
    elif job == "stream_best_score_upsert":
        query = streaming.start_best_score_upsert(first, checkpoint, output, trigger)
    elif job == "stream_roster_upsert":
        query = streaming.start_roster_upsert(first, checkpoint, output, trigger)
    elif job == "stream_route_by_name":
        query = streaming.start_route_by_name(first, checkpoint, output, options.get("name", scores.ROUTED_NAME),
                                              trigger)
    elif job == "stream_whitelist_students":
        query = streaming.start_whitelist_students(first, _stream(spark, inputs[1]), checkpoint, output,
                                                   trigger)
    else:
        raise ValueError(f"unknown streaming job {job}")
    query.awaitTermination()


STREAM_JOBS = {
    "stream_word_count": 1, "stream_line_count": 1, "stream_token_count_excluding": 2,
    "stream_validate_scores": 1, "stream_windowed_word_count": 1, "stream_watermark_word_count": 1,
    "stream_dedup_lines": 1, "stream_best_score_upsert": 1, "stream_roster_upsert": 1,
    "stream_route_by_name": 1, "stream_whitelist_students": 2,
}


def run_daily_merge(spark: SparkSession, job: str, inputs: list[str], state: str, **_) -> None:
    """Apply every landed day not yet merged into the state folder."""
    from linetally.plans import daily

    merge = {"word_count_incremental_merge": daily.merge_word_counts_day,
             "roster_upsert": daily.merge_roster_day}[job]
    daily.run_daily(spark, spark.read.parquet(inputs[0]), state, merge)


DAILY_JOBS = {"word_count_incremental_merge": 1, "roster_upsert": 1}
