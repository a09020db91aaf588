"""The monitoring page kept current on a fixed refresh period.

One streaming query reads the five feed tables as streams and, after every
micro-batch (every refresh period when run continuously), brings all figures of
the page up to date: row counts per feed, readings per weather condition and
their shares, incidents per type, the newest speed and temperature readings
and the newest vehicle events.  Only the new rows are read: counts are added to
the previous counts and each newest-N list is merged with the batch's own top
N, so a refresh costs the size of the new data, not of the tables.  State is
versioned by batch id, so a replayed batch produces the same figures.

The published table is long-form, one row per figure entry::

    figure     'count', 'weather_condition', 'weather_share', 'incident_type',
               'speed', 'temperature' or 'recent_vehicle'
    label      feed name, category, or device id for recent vehicles
    position   1-based rank for the newest-N lists (newest first)
    timestamp  reading time for the lists
    value      count, share, speed or temperature
    location   location of recent vehicle readings
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..feeds import FEED_NAMES
from ..operators.dashboard import newest_first, with_total
from ..sources.tables import stream_feed
from . import state

TIMELINE_ROWS = 300
RECENT_ROWS = 20

ROW_SCHEMA = T.StructType([
    T.StructField("feed", T.StringType()), T.StructField("id", T.StringType()),
    T.StructField("device_id", T.StringType()), T.StructField("timestamp", T.TimestampType()),
    T.StructField("location", T.StringType()), T.StructField("speed", T.DoubleType()),
    T.StructField("temperature", T.DoubleType()),
    T.StructField("weather_condition", T.StringType()), T.StructField("type", T.StringType())])

COUNT_SCHEMA = T.StructType([T.StructField("view", T.StringType()),
                             T.StructField("grp", T.StringType()),
                             T.StructField("count", T.LongType())])

LIST_SCHEMA = T.StructType([
    T.StructField("list", T.StringType()), T.StructField("id", T.StringType()),
    T.StructField("device_id", T.StringType()), T.StructField("timestamp", T.TimestampType()),
    T.StructField("value", T.DoubleType()), T.StructField("location", T.StringType())])

FIGURE_SCHEMA = T.StructType([
    T.StructField("figure", T.StringType()), T.StructField("label", T.StringType()),
    T.StructField("position", T.IntegerType()), T.StructField("timestamp", T.TimestampType()),
    T.StructField("value", T.DoubleType()), T.StructField("location", T.StringType())])


def feed_rows(spark: SparkSession, root: str, max_files: int | None = None) -> DataFrame:
    """The five feed tables as one stream of the columns the page uses."""
    parts = []
    for f in FEED_NAMES:
        s = stream_feed(spark, root, f, max_files_per_trigger=max_files)
        have = set(s.columns)
        parts.append(s.select(*[
            (F.lit(f) if c.name == "feed" else
             F.col(c.name) if c.name in have else F.lit(None)).cast(c.dataType).alias(c.name)
            for c in ROW_SCHEMA.fields]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def batch_counts(rows: DataFrame) -> DataFrame:
    keys = F.array(
        F.struct(F.lit("feed").alias("view"), F.col("feed").alias("grp")),
        F.when(F.col("feed") == "weather_data",
               F.struct(F.lit("weather_condition").alias("view"),
                        F.col("weather_condition").alias("grp"))),
        F.when(F.col("feed") == "emergency_data",
               F.struct(F.lit("incident_type").alias("view"), F.col("type").alias("grp"))))
    k = rows.select(F.explode(keys).alias("k")).where(F.col("k").isNotNull())
    return k.groupBy("k.view", "k.grp").agg(F.count(F.lit(1)).alias("count"))


def batch_lists(rows: DataFrame) -> DataFrame:
    def top(feed: str, name: str, value: str, n: int) -> DataFrame:
        r = rows.where(F.col("feed") == feed)
        return r.orderBy(*newest_first()).limit(n).select(
            F.lit(name).alias("list"), "id", "device_id", "timestamp",
            F.col(value).alias("value"), "location")
    return (top("vehicle_data", "speed", "speed", TIMELINE_ROWS)
            .unionByName(top("weather_data", "temperature", "temperature", TIMELINE_ROWS))
            .unionByName(top("vehicle_data", "recent_vehicle", "speed", RECENT_ROWS)))


def merge_lists(lists: DataFrame) -> DataFrame:
    """Keep each list's newest entries, one per id."""
    sizes = F.when(F.col("list") == "recent_vehicle", RECENT_ROWS).otherwise(TIMELINE_ROWS)
    d = lists.dropDuplicates(["list", "id"])
    rank = F.row_number().over(Window.partitionBy("list").orderBy(*newest_first()))
    return d.withColumn("_r", rank).where(F.col("_r") <= sizes).drop("_r")


def figures(counts: DataFrame, lists: DataFrame) -> DataFrame:
    """The long-form figure table from the counts and newest-N lists."""
    spark = counts.sparkSession
    names = spark.createDataFrame([("feed", f) for f in FEED_NAMES], "view string, grp string")
    feed_counts = names.join(counts, ["view", "grp"], "left").select(
        F.lit("count").alias("figure"), F.col("grp").alias("label"),
        F.coalesce("count", F.lit(0)).cast("double").alias("value"))
    cats = counts.where(F.col("view") != "feed").select(
        F.col("view").alias("figure"), F.col("grp").alias("label"),
        F.col("count").cast("double").alias("value"))
    weather = with_total(counts.where(F.col("view") == "weather_condition"), "count")
    shares = weather.select(
        F.lit("weather_share").alias("figure"), F.col("grp").alias("label"),
        (F.col("count") / F.col("_total")).alias("value"))
    scalar = feed_counts.unionByName(cats).unionByName(shares).select(
        "figure", "label", F.lit(None).cast("int").alias("position"),
        F.lit(None).cast("timestamp").alias("timestamp"), "value",
        F.lit(None).cast("string").alias("location"))
    pos = F.row_number().over(Window.partitionBy("list").orderBy(*newest_first()))
    listed = lists.select(
        F.col("list").alias("figure"),
        F.when(F.col("list") == "recent_vehicle", F.col("device_id")).alias("label"),
        pos.cast("int").alias("position"), "timestamp", "value",
        F.when(F.col("list") == "recent_vehicle", F.col("location")).alias("location"))
    return scalar.unionByName(listed)


def refresh(spark: SparkSession, root: str, out_dir: str, period: str = "5 seconds",
            available_now: bool = True, max_files: int | None = None) -> DataFrame:
    """Keep every figure of the page current; returns the newest figure table."""
    counts_path, lists_path, fig_path = (f"{out_dir}/counts", f"{out_dir}/lists",
                                         f"{out_dir}/figures")

    def write(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        rows = batch.persist()
        try:
            prev_c = state.read_version(s, counts_path, COUNT_SCHEMA, batch_id)
            prev_l = state.read_version(s, lists_path, LIST_SCHEMA, batch_id)
            counts = (prev_c.unionByName(batch_counts(rows)).groupBy("view", "grp")
                      .agg(F.sum("count").cast("long").alias("count")))
            lists = merge_lists(prev_l.unionByName(batch_lists(rows)))
            state.write_version(counts, counts_path, batch_id)
            state.write_version(lists, lists_path, batch_id)
        finally:
            rows.unpersist()
        c = state.read_version(s, counts_path, COUNT_SCHEMA)
        lst = state.read_version(s, lists_path, LIST_SCHEMA)
        state.write_version(figures(c, lst), fig_path, batch_id)

    w = (feed_rows(spark, root, max_files).writeStream.queryName("dashboard_refresh")
         .foreachBatch(write).option("checkpointLocation", f"{out_dir}/checkpoint"))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=period)
    q = w.start()
    if available_now:
        q.awaitTermination()
    return state.latest_version(spark, fig_path, FIGURE_SCHEMA)
