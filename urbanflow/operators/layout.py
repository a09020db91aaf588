"""Time layout of a feed table: partitioned by event date, sorted by time.

Rows are range-partitioned on (event_date, timestamp) before writing, so one
busy date is split over several tasks instead of landing in one, and every
file holds a sorted run of times.  Files are written with microsecond
timestamps, whose Parquet statistics let a time filter skip row groups; the
reader adds the matching event_date filter so whole dates are pruned.
NULL timestamps go to their own partition (event_date NULL).  Row groups carry
Bloom filters of their ids, for the ingest's check of stored ids.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.timefmt import instant
from ..sources.tables import ID_FILTERS, conform


def with_event_date(df: DataFrame, ts: str = "timestamp") -> DataFrame:
    return df.withColumn("event_date", F.to_date(ts))


TARGET_TASK_BYTES = 256 * 1024 * 1024  # input bytes per writing task


def input_bytes(df: DataFrame) -> int:
    """Spark's own size estimate of the data a DataFrame reads; 0 if it has none.

    Taken from the optimized plan's statistics, which come from the file
    listing Spark already made, so no extra calls reach the file system.
    """
    size = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(str(size)) if int(str(size)) < 1 << 62 else 0


def write_time_layout(df: DataFrame, path: str, ts: str = "timestamp",
                      partitions: int | None = None) -> None:
    """Write the rows to a new folder ``path`` (an existing one is left alone: error).

    The number of writing tasks follows the input size (about 256 MB of input
    each, at least the session's shuffle partitions), so files stay a workable
    size however large the table is.
    """
    spark = df.sparkSession
    n = partitions or max(int(spark.conf.get("spark.sql.shuffle.partitions")),
                          -(-input_bytes(df) // TARGET_TASK_BYTES))
    d = with_event_date(df, ts)
    d = d.repartitionByRange(n, F.col("event_date").asc_nulls_first(),
                             F.col(ts).asc_nulls_first(),
                             # Rows without a time, or with the same, are dealt out by id.
                             *(["id"] if "id" in df.columns else []))
    (d.sortWithinPartitions(F.col("event_date").asc_nulls_first(), F.col(ts).asc_nulls_first())
     .write.options(**ID_FILTERS).mode("errorifexists").partitionBy("event_date").parquet(path))


def read_time_layout(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    full = T.StructType(list(schema.fields) + [T.StructField("event_date", T.DateType())])
    return spark.read.schema(full).parquet(path)


def holding_newest(df: DataFrame, n: int) -> DataFrame:
    """Of a table in time layout, the dates that hold its n newest rows, and no others.

    Rows without a time are newest. Rows are counted per date first, from the
    files' footers alone.
    """
    counts = df.groupBy("event_date").agg(F.count(F.lit(1)).alias("rows"))
    left, day = n, F.col("event_date")
    wanted = F.lit(True)
    for date, rows in counts.orderBy(day.desc_nulls_first()).collect():
        wanted = day.isNull() if date is None else day.isNull() | (day >= F.lit(date))
        left -= rows
        if left <= 0:
            break
    return df.where(wanted)


def read_newest(spark: SparkSession, path: str, schema: T.StructType, n: int) -> DataFrame:
    """Rows of a table that include its n newest; of one in time layout, only their dates."""
    table = spark.read.parquet(path)
    return conform(holding_newest(table, n) if "event_date" in table.columns else table, schema)


def _utc_date(at: datetime) -> Column:
    return F.lit((at if at.tzinfo is None else at.astimezone(timezone.utc)).date())


def between(df: DataFrame, start: datetime | None, end: datetime | None,
            ts: str = "timestamp") -> DataFrame:
    """Rows with start <= timestamp < end, with the date filter that prunes partitions."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(ts) >= instant(start)) & (F.col("event_date") >= _utc_date(start))
    if end is not None:
        cond = cond & (F.col(ts) < instant(end)) & (F.col("event_date") <= _utc_date(end))
    return df.where(cond)
