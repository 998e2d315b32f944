"""Plain-text inputs: files, folders and key lists."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linetally.functions.text import parse_field, split_fields
from linetally.session import fresh_dir


def read_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """One row per line (``line string``) of a file, folder or glob.

    Blank lines are kept, ``.gz`` and ``.bz2`` files are decompressed, a line
    ends at LF, CR or CR LF, and invalid UTF-8 becomes U+FFFD.
    """
    df = spark.read.option("recursiveFileLookup", "true").text(path)
    return df.select(F.make_valid_utf8("value").alias("line"))


def _path_below(spark: SparkSession, folder: str, file: Column) -> Column:
    """The part of a file's address below ``folder``, percent-decoded ('+' is literal in an address)."""
    root = spark._jvm.org.apache.hadoop.fs.Path(folder)
    fs = root.getFileSystem(spark._jsc.hadoopConfiguration())
    root_path = fs.makeQualified(root).toUri().getRawPath().rstrip("/") + "/"
    start = F.locate(root_path, file) + F.lit(len(root_path))
    return F.url_decode(F.replace(F.substring(file, start, F.lit(1 << 30)), F.lit("+"), F.lit("%2B")))


def read_text_folder(spark: SparkSession, path: str, strip_suffixes: tuple[str, ...] = (".gz", ".bz2")) -> DataFrame:
    """Read every text file below ``path`` (plain or compressed) in one job.

    Returns ``file_path`` (relative to ``path``, compression suffix removed),
    ``line_no`` (1-based position of the line within its file) and ``line``.

    Line numbers are computed without gathering a file into one task: each
    scan split tags its rows with a row index, and a summary of one row per
    split gives each split's first line number within its file.  The summary
    is written first, so Spark knows its size and chooses the join by it.
    The files are read twice rather than copied: a file split always yields
    the same rows in the same order, so both reads (and any re-executed task)
    assign the same row indexes.
    """
    raw = (spark.read.option("recursiveFileLookup", "true").text(path)
           .select(F.col("_metadata.file_path").alias("_file"),
                   F.col("_metadata.file_block_start").alias("_block"),
                   F.monotonically_increasing_id().alias("_row"),
                   F.make_valid_utf8("value").alias("line")))
    splits = raw.groupBy("_file", "_block").agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first"))
    earlier = Window.partitionBy("_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.select("_file", "_block", "_first",
                           F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    summary = fresh_dir(spark, "text-splits")
    splits.write.parquet(summary)
    rel = _path_below(spark, path, F.col("_file"))
    stripped = rel
    for suffix in strip_suffixes:
        stripped = F.when(rel.endswith(F.lit(suffix)),
                          F.substring(rel, F.lit(1), F.length(rel) - len(suffix))).otherwise(stripped)
    return (raw.join(spark.read.parquet(summary), ["_file", "_block"])
            .select(stripped.alias("file_path"),
                    (F.col("_offset") + F.col("_row") - F.col("_first") + 1).cast("int").alias("line_no"),
                    "line"))


def read_keys(spark: SparkSession, path: str, field: int | None = None, arity: int | None = None,
              sep: str = "\t") -> DataFrame:
    """Distinct keys (``key string``) from a key-list file or folder.

    With ``field=None`` each whole line is a key (the blank line is the key
    '').  Otherwise the key is that field of lines that split into exactly
    ``arity`` fields (trailing empty fields dropped).
    """
    lines = read_lines(spark, path)
    if field is None:
        return lines.select(F.col("line").alias("key")).distinct()
    parts = split_fields(F.col("line"), sep)
    keep = F.size(parts) == F.lit(arity) if arity is not None else F.size(parts) > F.lit(field)
    return lines.where(keep).select(F.get(parts, field).alias("key")).distinct()


def _parsed_files(spark: SparkSession, path: str | list[str], names: tuple[str, ...], sep: str,
                  types: dict[str, str] | None, extra: str) -> DataFrame:
    """One row per line with ``_file, _line``, the typed fields as ``_record`` and whether they are all there, ``_ok``.

    A line is a record when it splits (trailing empty fields dropped) into exactly ``len(names)`` fields
    (``extra="truncate"`` also accepts longer lines and keeps their first fields) and every typed field
    holds a value of its type: :func:`~linetally.functions.text.parse_field` tells which text does.
    """
    if extra not in ("reject", "truncate"):
        raise ValueError("extra must be 'reject' or 'truncate'")
    lines = spark.read.option("recursiveFileLookup", "true").text(path).select(
        F.col("_metadata.file_path").alias("_file"), F.make_valid_utf8("value").alias("_line"))
    parts = lines.select("_file", "_line", split_fields("_line", sep).alias("_parts"))
    fields = [parse_field(F.get("_parts", i), (types or {}).get(name, "string")).alias(name) for i, name in enumerate(names)]
    found = parts.select("_file", "_line", F.size("_parts").alias("_n"), F.struct(*fields).alias("_record"))
    fits = F.col("_n") == len(names) if extra == "reject" else F.col("_n") >= len(names)
    for name in names:
        fits = fits & F.col("_record")[name].isNotNull()
    return found.select("_file", "_line", "_record", fits.alias("_ok"))


def read_records(spark: SparkSession, path: str | list[str], names: tuple[str, ...], sep: str = "\t",
                 types: dict[str, str] | None = None, extra: str = "reject", on_bad: str = "drop") -> DataFrame:
    """Delimited text files as a table with columns ``names``.

    Lines that are no records are dropped (``on_bad="drop"``) or fail the job (``on_bad="fail"``); use
    :func:`split_records` to keep them.
    """
    if on_bad not in ("drop", "fail"):
        raise ValueError("on_bad must be 'drop' or 'fail'")
    ok = F.col("_ok")
    if on_bad == "fail":
        ok = F.when(ok, True).otherwise(F.raise_error(F.concat(F.lit("malformed line: "), F.col("_line"))))
    # A generator of one row or none, where a filter would make Spark parse each line twice.
    return _parsed_files(spark, path, names, sep, types, extra).select(F.inline(F.when(ok, F.array("_record"))))


def split_records(spark: SparkSession, path: str, names: tuple[str, ...], sep: str = "\t",
                  types: dict[str, str] | None = None, extra: str = "reject") -> tuple[DataFrame, DataFrame]:
    """The folder's records (``file_path`` and the columns ``names``) and its other lines (``file_path, line``).

    Every line is parsed once and goes to one of two tables in the shared folder. ``file_path`` is relative
    to ``path``. Equal lines all appear.
    """
    target = fresh_dir(spark, "records")
    parsed = _parsed_files(spark, path, names, sep, types, extra)
    (parsed.select(_path_below(spark, path, F.col("_file")).alias("_file"), F.when(~F.col("_ok"), F.col("_line")).alias("_line"),
                   F.when(F.col("_ok"), F.col("_record")).alias("_record"), "_ok")
     .write.partitionBy("_ok").parquet(target))
    written = spark.read.schema(parsed.schema).parquet(target)
    return (written.where("_ok").select(F.col("_file").alias("file_path"), "_record.*"),
            written.where("not _ok").select(F.col("_file").alias("file_path"), F.col("_line").alias("line")))
