"""Streaming jobs.  Each ``start_*`` function starts a query and returns its
``StreamingQuery``; ``read_*`` helpers read the job's current result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from linetally.functions.text import recency_key
from linetally.operators.records import SCORE_FIELDS, STUDENT_FIELDS, parse_records, parse_scores
from linetally.operators.tokens import explode_tokens, explode_words
from linetally.plans.tokens import blacklist_entries
from linetally.streaming.tables import KeyedSink, read_keyed
from linetally.plans.scores import ROUTED_NAME


# Copies of each key in the whitelist join. Lines and keys in a checkpoint meet by this number, so it never changes.
KEY_COPIES = 8


def landed_stream(spark: SparkSession, folder: str, schema: StructType,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """A landing folder of Parquet files as a stream, in arrival order."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def _lines_once(stream: DataFrame, *cols: str) -> DataFrame:
    """Non-null lines, each line_id once however late its replay arrives.

    The de-duplication state holds every line_id seen (RocksDB state store
    recommended for large inputs).
    """
    return stream.where(F.col("line").isNotNull()).select("line_id", "line", *cols).dropDuplicates(["line_id"])


def _start_update(result: DataFrame, keys: list[str], checkpoint: str, output: str, trigger: dict | None,
                  change=lambda batch: batch) -> StreamingQuery:
    """Upsert the changed rows of every batch, after ``change``, into the keyed table ``output``."""
    sink = KeyedSink(output, keys)
    writer = result.writeStream.outputMode("update").option("checkpointLocation", checkpoint) \
        .foreachBatch(lambda batch, number: sink.write(change(batch), number))
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def _start_append(result: DataFrame, checkpoint: str, output: str, trigger: dict | None,
                  partition_by: list[str] | None = None) -> StreamingQuery:
    writer = result.writeStream.outputMode("append").option("checkpointLocation", checkpoint).format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start(output)


def start_word_count(stream: DataFrame, checkpoint: str, output: str, trigger: dict | None = None) -> StreamingQuery:
    """Running word frequencies; updated tokens are upserted every batch."""
    counts = explode_words(_lines_once(stream)).groupBy("token").agg(F.count(F.lit(1)).alias("count"))
    return _start_update(counts, ["token"], checkpoint, output, trigger)


def read_word_count(spark: SparkSession, output: str) -> DataFrame:
    """Current ``token, count`` of a running count table."""
    return read_keyed(spark, output, ["token"], ["count"], "token string, count bigint")


def start_line_count(stream: DataFrame, checkpoint: str, output: str, trigger: dict | None = None) -> StreamingQuery:
    """Running number of distinct non-null lines."""
    total = _lines_once(stream).agg(F.count(F.lit(1)).alias("line_count"))
    return _start_update(total, [], checkpoint, output, trigger)


def read_line_count(spark: SparkSession, output: str) -> DataFrame:
    """Current ``line_count`` (0 before any line)."""
    latest = read_keyed(spark, output, [], ["line_count"], "line_count bigint")
    return latest.agg(F.coalesce(F.max("line_count"), F.lit(0)).cast("bigint").alias("line_count"))


def start_token_count_excluding(stream: DataFrame, blacklist: DataFrame, checkpoint: str, output: str,
                                trigger: dict | None = None) -> StreamingQuery:
    """Running comma-token frequencies minus a static blacklist."""
    counts = explode_tokens(_lines_once(stream)).groupBy("token").agg(F.count(F.lit(1)).alias("count"))
    entries = blacklist_entries(blacklist).withColumnRenamed("key", "token")
    return _start_update(counts, ["token"], checkpoint, output, trigger, lambda batch: batch.join(entries, "token", "left_anti"))


def start_validate_scores(stream: DataFrame, checkpoint: str, typed: str, quarantine: str,
                          trigger: dict | None = None) -> StreamingQuery:
    """Parse every distinct line once into the typed table or the quarantine."""
    lines = stream.select("line_id", "file_path", "line_no", "line").dropDuplicates(["line_id"])
    parsed = parse_scores(lines, keep=("line_id", "file_path", "line_no", "line"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        batch.where("valid").select("line_id", *SCORE_FIELDS).write.mode("overwrite") \
            .parquet(f"{typed}/batch={batch_id}")
        batch.where(~F.col("valid")).select("line_id", "file_path", "line_no", "line").write.mode("overwrite") \
            .parquet(f"{quarantine}/batch={batch_id}")
        batch.unpersist()

    writer = parsed.writeStream.option("checkpointLocation", checkpoint).foreachBatch(sink)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def start_windowed_word_count(stream: DataFrame, checkpoint: str, output: str, lateness: str | None = None,
                              trigger: dict | None = None) -> StreamingQuery:
    """Word counts per UTC hour of ``written_at``; late files update their window, which is then re-published.

    All windows stay in state by default.  With ``lateness``, windows older than that, measured from the
    newest ``written_at``, are forgotten and lines for them are dropped, so one file with a time in the
    future can make the job drop others.
    """
    lines = _lines_once(stream, "written_at").where(F.col("written_at").isNotNull())
    if lateness:
        lines = lines.withWatermark("written_at", lateness)
    words = explode_words(lines, keep=("written_at",))
    counts = words.groupBy(F.window("written_at", "1 hour"), "token").agg(F.count(F.lit(1)).alias("count")) \
        .select(F.col("window.start").alias("window_start"), "token", "count")
    return _start_update(counts, ["window_start", "token"], checkpoint, output, trigger)


def read_windowed_word_count(spark: SparkSession, output: str) -> DataFrame:
    """Current ``window_start, token, count``."""
    return read_keyed(spark, output, ["window_start", "token"], ["count"],
                      "window_start timestamp, token string, count bigint")


def start_watermark_word_count(stream: DataFrame, checkpoint: str, output: str, lateness: str = "1 day",
                               trigger: dict | None = None) -> StreamingQuery:
    """Hourly word counts by ``written_at`` emitted once per window, when the
    watermark passes its end; lines later than ``lateness`` are dropped, and
    replays within the lateness are removed with bounded state."""
    lines = stream.where(F.col("line").isNotNull() & F.col("written_at").isNotNull()) \
        .select("line_id", "line", "written_at").withWatermark("written_at", lateness) \
        .dropDuplicatesWithinWatermark(["line_id"])
    words = explode_words(lines, keep=("written_at",))
    counts = words.groupBy(F.window("written_at", "1 hour"), "token").agg(F.count(F.lit(1)).alias("count")) \
        .select(F.col("window.start").alias("window_start"), "token", "count")
    return _start_append(counts, checkpoint, output, trigger)


def start_dedup_lines(stream: DataFrame, checkpoint: str, output: str, trigger: dict | None = None) -> StreamingQuery:
    """Forward every line_id once (NULL lines included)."""
    once = stream.select("line_id", "file_path", "line_no", "written_at", "landed_at", "line") \
        .dropDuplicates(["line_id"])
    return _start_append(once, checkpoint, output, trigger)


def start_best_score_upsert(stream: DataFrame, checkpoint: str, output: str,
                            trigger: dict | None = None) -> StreamingQuery:
    """Best valid score per (student, course).  A replay cannot raise a
    maximum, so no de-duplication state is needed."""
    rows = parse_scores(stream.where(F.col("line").isNotNull())).where("valid")
    best = rows.groupBy("student_id", "course_name").agg(F.max("score").alias("best_score"))
    return _start_update(best, ["student_id", "course_name"], checkpoint, output, trigger)


def read_best_scores(spark: SparkSession, output: str) -> DataFrame:
    """Current ``student_id, course_name, best_score``."""
    return read_keyed(spark, output, ["student_id", "course_name"], ["best_score"],
                      "student_id string, course_name string, best_score int")


def start_roster_upsert(stream: DataFrame, checkpoint: str, output: str, trigger: dict | None = None) -> StreamingQuery:
    """Latest name and class per (student, course) by written_at then line_id;
    a late file never overrides a record written after it."""
    rows = parse_records(stream.where(F.col("line").isNotNull()), STUDENT_FIELDS,
                         keep=("line_id", "written_at")).where("valid")
    packed = F.struct(recency_key().alias("_recency"), F.col("name"), F.col("class_name"))
    latest = rows.groupBy("student_id", "course_id").agg(F.max(packed).alias("_latest")) \
        .select("student_id", "course_id", F.col("_latest.name").alias("name"),
                F.col("_latest.class_name").alias("class_name"))
    return _start_update(latest, ["student_id", "course_id"], checkpoint, output, trigger)


def read_roster(spark: SparkSession, output: str) -> DataFrame:
    """Current ``student_id, course_id, name, class_name``."""
    return read_keyed(spark, output, ["student_id", "course_id"], ["name", "class_name"])


def start_route_by_name(stream: DataFrame, checkpoint: str, output: str, name: str = ROUTED_NAME,
                        trigger: dict | None = None) -> StreamingQuery:
    """Append valid score records (score as text) to ``shard=0`` when the name
    is ``name`` and to ``shard=1`` otherwise."""
    rows = parse_records(_lines_once(stream), SCORE_FIELDS).where("valid")
    shard = F.when(F.col("name") == F.lit(name), F.lit(0)).otherwise(F.lit(1)).cast("int")
    routed = rows.select(shard.alias("shard"), *SCORE_FIELDS)
    return _start_append(routed, checkpoint, output, trigger, partition_by=["shard"])


def start_whitelist_students(students: DataFrame, locations: DataFrame, checkpoint: str, output: str,
                             trigger: dict | None = None) -> StreamingQuery:
    """Forward each student line once as soon as its id has a well-formed
    location line, whichever of the two lands first.

    Both sides are kept in join state (no watermark: an admitting location
    may land arbitrarily late).  The key side is de-duplicated, then copied
    to ``KEY_COPIES`` salt values; each student line takes the salt given by a
    hash of its line_id.  A line therefore meets exactly one key row and is
    emitted once, and an id shared by a large part of all lines spreads its
    join state over as many partitions instead of one.
    """
    lines = _lines_once(students)
    records = parse_records(lines, STUDENT_FIELDS, extra="truncate", keep=("line_id",)).where("valid") \
        .select("line_id", *STUDENT_FIELDS,
                F.pmod(F.xxhash64("line_id"), F.lit(KEY_COPIES)).cast("int").alias("_salt"))
    keys = parse_records(locations.where(F.col("line").isNotNull()), ("key", "_p", "_c", "_d")) \
        .where("valid").select(F.col("key").alias("student_id")).dropDuplicates(["student_id"]) \
        .select("student_id", F.explode(F.sequence(F.lit(0), F.lit(KEY_COPIES - 1))).alias("_salt"))
    admitted = records.join(keys, ["student_id", "_salt"], "inner").select("line_id", *STUDENT_FIELDS)
    return _start_append(admitted, checkpoint, output, trigger)
