"""Joins with the latest earlier record of the same key."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linetally.functions.text import utc_date


def with_latest_before(rows: DataFrame, records: DataFrame, key: str, values: list[str],
                       time: str = "written_at", tie: str = "line_id") -> DataFrame:
    """``rows`` with ``values`` of the latest record of the same ``key`` that is not later than the row.

    Latest means greatest ``time``, then greatest ``tie``; records without a time are older than any
    other. Rows without a time, or without such a record, get NULL.

    Rows and records meet as distinct moments per key, so rows are never paired with records. The
    moments of one day are ordered together and the last record of each day is carried on to later days,
    so a key that occurs everywhere is spread over its days.
    """
    asked = rows.where(F.col(time).isNotNull()).select(F.col(key).alias("_key"), F.col(time).alias("_time"),
                                                      F.lit(True).alias("_asked"))
    known = records.select(F.col(key).alias("_key"), F.col(time).alias("_time"), F.lit(False).alias("_asked"),
                           F.struct(F.col(tie), *values).alias("_record"))
    moments = (asked.unionByName(known, allowMissingColumns=True).groupBy("_key", "_time")
               .agg(F.max("_asked").alias("_asked"), F.max("_record").alias("_record"))
               .withColumn("_day", utc_date("_time")))
    so_far = Window.partitionBy("_key", "_day").orderBy("_time").rowsBetween(Window.unboundedPreceding, 0)
    in_day = moments.withColumn("_latest", F.last("_record", ignorenulls=True).over(so_far))
    earlier = Window.partitionBy("_key").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    carried = (in_day.groupBy("_key", "_day").agg(F.max(F.struct("_time", "_latest")).alias("_end"))
               .select("_key", "_day", F.last("_end._latest", ignorenulls=True).over(earlier).alias("_carried")))
    found = (in_day.where("_asked").join(carried, ["_key", "_day"])
             .select("_key", "_time", F.coalesce("_latest", "_carried").alias("_found")))
    return (rows.join(found, (rows[key] == found["_key"]) & (rows[time] == found["_time"]), "left")
            .select(*[rows[c] for c in rows.columns], *[F.col(f"_found.{v}").alias(v) for v in values]))
