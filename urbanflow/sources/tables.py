"""Reading and creating the stored tables.

A catalog is a folder holding one Parquet table per name (``<root>/<name>.parquet``,
a file or a folder of files).  A table may be in time layout, partitioned by
event date (:mod:`urbanflow.operators.layout`).  Every read applies the declared schema, so
column order and types are fixed no matter how a file was written; Parquet
``timestamp_ntz`` columns become UTC ``timestamp`` columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..feeds import FEEDS, JOURNEY_SCHEMA, MESSAGE_SCHEMA, STEP_SCHEMA, FeedSpec
from ..session import exists, is_file, pin_result_settings


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the declared columns in order, cast to their declared types.

    Missing columns become typed NULLs, so a table written by an older job
    with fewer columns still reads.
    """
    have = set(df.columns)
    cols = []
    for f in schema.fields:
        if f.name in have:
            c = F.col(f"`{f.name}`")
            if df.schema[f.name].dataType != f.dataType:
                c = c.cast(f.dataType)
            cols.append(c.alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


#: Writer options that give each row group a Bloom filter of its ids. A lookup of a few
#: ids then skips nearly all row groups that do not hold them.
ID_FILTERS = {"parquet.bloom.filter.enabled#id": "true",
              "parquet.bloom.filter.adaptive.enabled": "true",
              "parquet.bloom.filter.fpp#id": "0.000001",
              "parquet.bloom.filter.max.bytes": str(8 << 20)}


def read_parquet(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a Parquet table with its declared schema; an absent one is an error."""
    pin_result_settings(spark)
    return conform(spark.read.parquet(path), schema)


def read_feed(spark: SparkSession, root: str, feed: str | FeedSpec) -> DataFrame:
    spec = FEEDS[feed] if isinstance(feed, str) else feed
    return read_parquet(spark, table_path(root, spec.name), spec.stored_schema)


def read_messages(spark: SparkSession, root: str, name: str = "feed_messages") -> DataFrame:
    return read_parquet(spark, table_path(root, name), MESSAGE_SCHEMA)


def read_journeys(spark: SparkSession, root: str) -> DataFrame:
    return read_parquet(spark, table_path(root, "journeys"), JOURNEY_SCHEMA)


def read_steps(spark: SparkSession, root: str) -> DataFrame:
    return read_parquet(spark, table_path(root, "journey_steps"), STEP_SCHEMA)


def stream_parquet(spark: SparkSession, path: str, schema: T.StructType,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a Parquet table as a stream of newly arriving files.

    A file stream watches a folder.  When ``path`` is a single file, the folder
    holding it is watched with a filter on the file's name.  The physical
    schema of the files is used for reading, then conformed to ``schema``.
    """
    pin_result_settings(spark)
    physical = spark.read.parquet(path).schema
    # By default, files a week older than the newest one would be left out.
    reader = spark.readStream.schema(physical).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_file(spark, path):
        folder, name = path.rsplit("/", 1)
        df = reader.option("pathGlobFilter", name).parquet(folder)
    else:
        df = reader.parquet(path)
    return conform(df, schema)


def stream_feed(spark: SparkSession, root: str, feed: str | FeedSpec, **kw) -> DataFrame:
    spec = FEEDS[feed] if isinstance(feed, str) else feed
    return stream_parquet(spark, table_path(root, spec.name), spec.stored_schema, **kw)


def create_feed_tables(spark: SparkSession, root: str, feeds=None) -> list[str]:
    """Create empty typed feed tables where none exist yet.

    Existing tables are left as they are: clearing a table is for its owner to
    do.  Readers always apply the declared schema, so an empty table reads
    back with its columns.
    """
    written = []
    for name in feeds or list(FEEDS):
        spec = FEEDS[name] if isinstance(name, str) else name
        path = table_path(root, spec.name)
        if exists(spark, path):
            continue
        spark.createDataFrame([], spec.stored_schema).write.mode("errorifexists").parquet(path)
        written.append(path)
    return written
