"""Views kept current while the feed tables grow, read as streams.

Counts and hourly volumes are Spark streaming aggregations: their state lives
in the checkpoint, each stored row is counted once however the input is split,
and with no watermark a row days late still counts in its own hour.  The
aggregates are small (one row per group), so every micro-batch publishes the
complete result as a new snapshot.

Keyed tables (latest reading per device, incident status, activity sessions)
are merged on read: each micro-batch writes only its own partial result under
its batch id, and readers fold those with the table's associative merge
(:mod:`urbanflow.streaming.state`).  A batch costs the size of the batch, and a
replayed batch overwrites its own result.  The newest-N list is small and kept
as one version per batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..feeds import EMERGENCY, FEED_NAMES, FEEDS
from ..operators import devices as dev
from ..operators import incidents as inc
from ..operators.dashboard import newest_first
from ..sources.tables import stream_feed
from . import state


def _run(stream_writer, checkpoint: str, available_now: bool, processing_time: str | None,
         name: str | None = None):
    """Start the query; with ``available_now`` wait until it has read everything.

    Run continuously, the query keeps going under ``name`` (see
    ``spark.streams.active``) and the function returns the current result.
    """
    w = stream_writer.option("checkpointLocation", checkpoint)
    if name:
        w = w.queryName(name)
    if available_now:
        w = w.trigger(availableNow=True)
    elif processing_time:
        w = w.trigger(processingTime=processing_time)
    q = w.start()
    if available_now:
        q.awaitTermination()
    return q


def _snapshot_writer(path: str, finish: Callable[[DataFrame], DataFrame] | None = None):
    def write(batch: DataFrame, batch_id: int) -> None:
        out = finish(batch) if finish else batch
        state.write_version(out, path, batch_id)
    return write


# ---------------------------------------------------------------- counts

COUNT_SCHEMA = T.StructType([T.StructField("view", T.StringType()),
                             T.StructField("grp", T.StringType()),
                             T.StructField("count", T.LongType())])


def count_keys(spark: SparkSession, root: str, max_files: int | None = None) -> DataFrame:
    """(view, grp) per stored row: its feed, and its category for two feeds."""
    parts = []
    for f in FEED_NAMES:
        s = stream_feed(spark, root, f, max_files_per_trigger=max_files)
        keys = [F.struct(F.lit("feed").alias("view"), F.lit(f).alias("grp"))]
        if f == "weather_data":
            keys.append(F.struct(F.lit("weather_condition").alias("view"),
                                 F.col("weather_condition").alias("grp")))
        if f == "emergency_data":
            keys.append(F.struct(F.lit("incident_type").alias("view"),
                                 F.col("type").alias("grp")))
        parts.append(s.select(F.explode(F.array(*keys)).alias("k")).select("k.view", "k.grp"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _with_zero_feeds(counts: DataFrame) -> DataFrame:
    spark = counts.sparkSession
    counts = counts.select("view", F.when(~F.col("_grp_null"), F.col("_grp")).alias("grp"),
                           "count")
    feeds = spark.createDataFrame([("feed", f) for f in FEED_NAMES], "view string, grp string")
    missing = feeds.join(counts.where("view = 'feed'"), ["view", "grp"], "left_anti")
    return counts.unionByName(missing.withColumn("count", F.lit(0).cast("long")))


def live_counts(spark: SparkSession, root: str, out_dir: str, available_now: bool = True,
                processing_time: str | None = "5 seconds",
                max_files: int | None = None) -> DataFrame:
    """Dashboard counts (per feed, per weather condition, per incident type), kept current.

    The group text is kept in the streaming state as (text or '', is-NULL):
    state keys are never NULL, whichever feeds a micro-batch happens to hold.
    """
    keys = count_keys(spark, root, max_files)
    counts = keys.groupBy(
        "view", F.coalesce("grp", F.lit("")).alias("_grp"),
        F.col("grp").isNull().alias("_grp_null")).agg(F.count(F.lit(1)).alias("count"))
    w = (counts.writeStream.outputMode("complete")
         .foreachBatch(_snapshot_writer(f"{out_dir}/snapshots", _with_zero_feeds)))
    _run(w, f"{out_dir}/checkpoint", available_now, processing_time, "live_counts")
    return state.latest_version(spark, f"{out_dir}/snapshots", COUNT_SCHEMA)


# ---------------------------------------------------------------- hourly volumes

VOLUME_SCHEMA = T.StructType([T.StructField("feed", T.StringType()),
                              T.StructField("window_start", T.TimestampType()),
                              T.StructField("window_end", T.TimestampType()),
                              T.StructField("rows", T.LongType())])


def hourly_volumes(spark: SparkSession, root: str, out_dir: str, available_now: bool = True,
                   processing_time: str | None = "1 minute",
                max_files: int | None = None) -> DataFrame:
    """Rows per feed and event-time hour; late rows count in their own hour."""
    parts = [stream_feed(spark, root, f, max_files_per_trigger=max_files)
             .where(F.col("timestamp").isNotNull())
             .select(F.lit(f).alias("feed"), "timestamp") for f in FEED_NAMES]
    u = parts[0]
    for p in parts[1:]:
        u = u.unionByName(p)
    agg = u.groupBy("feed", F.window("timestamp", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("rows"))
    flat = agg.select("feed", F.col("w.start").alias("window_start"),
                      F.col("w.end").alias("window_end"), "rows")
    w = flat.writeStream.outputMode("complete").foreachBatch(
        _snapshot_writer(f"{out_dir}/snapshots"))
    _run(w, f"{out_dir}/checkpoint", available_now, processing_time, "hourly_volumes")
    return state.latest_version(spark, f"{out_dir}/snapshots", VOLUME_SCHEMA)


# ---------------------------------------------------------------- newest N

LATEST_COLUMNS = ["id", "device_id", "timestamp", "speed", "location"]


def live_latest(spark: SparkSession, root: str, out_dir: str, n: int = 20,
                available_now: bool = True, processing_time: str | None = "5 seconds",
                        max_files: int | None = None) -> DataFrame:
    """The n newest vehicle readings, republished after every micro-batch.

    Each batch keeps its own n newest rows (a per-task top-n), merges them
    with the previous snapshot, drops repeated ids and keeps the n newest.
    """
    schema = T.StructType([f for f in FEEDS["vehicle_data"].stored_schema.fields
                           if f.name in LATEST_COLUMNS])
    schema = T.StructType([schema[c] for c in LATEST_COLUMNS])
    path = f"{out_dir}/snapshots"

    def write(batch: DataFrame, batch_id: int) -> None:
        spark_ = batch.sparkSession
        prev = state.read_version(spark_, path, schema, before=batch_id)
        top = batch.select(*LATEST_COLUMNS).orderBy(*newest_first()).limit(n)
        merged = prev.unionByName(top).dropDuplicates(["id"])
        state.write_version(merged.orderBy(*newest_first()).limit(n), path, batch_id)

    rows = stream_feed(spark, root, "vehicle_data", max_files_per_trigger=max_files)
    w = rows.writeStream.foreachBatch(write)
    _run(w, f"{out_dir}/checkpoint", available_now, processing_time, "live_latest")
    snap = state.latest_version(spark, path, schema)
    rank = F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(*newest_first()))
    return snap.select(rank.cast("int").alias("rank"), "device_id", "timestamp", "speed",
                       "location")


# ---------------------------------------------------------------- latest per device

DEVICE_LATEST_SCHEMA = T.StructType([
    T.StructField("device_id", T.StringType()), T.StructField("id", T.StringType()),
    T.StructField("timestamp", T.TimestampType()), T.StructField("location", T.StringType()),
    T.StructField("speed", T.DoubleType())])


def latest_per_device(rows: DataFrame) -> DataFrame:
    """The row with the largest timestamp per device, ties by larger id."""
    best = F.max(F.struct("timestamp", "id", "location", "speed")).alias("b")
    return (rows.where(F.col("timestamp").isNotNull()).groupBy("device_id").agg(best)
            .select("device_id", "b.id", "b.timestamp", "b.location", "b.speed"))


def device_latest(spark: SparkSession, root: str, out_dir: str, available_now: bool = True,
                  processing_time: str | None = "5 seconds",
                  max_files: int | None = None) -> DataFrame:
    """Latest reading per device, upserted after every batch (merged on read).

    Each batch writes only its own latest row per device; the table is the
    latest over those, so a late row replaces the current one only if it is
    later, whatever order the batches came in.
    """
    path = f"{out_dir}/table"

    def write(batch: DataFrame, batch_id: int) -> None:
        state.append_delta(latest_per_device(batch), path, batch_id)

    rows = stream_feed(spark, root, "vehicle_data", max_files_per_trigger=max_files)
    w = rows.writeStream.foreachBatch(write)
    _run(w, f"{out_dir}/checkpoint", available_now, processing_time, "device_latest")
    return state.read_merged(spark, path, DEVICE_LATEST_SCHEMA, latest_per_device)


# ---------------------------------------------------------------- incidents

INCIDENT_SCHEMA = T.StructType([EMERGENCY.stored_schema[c] for c in inc.ROW_COLUMNS])


def incident_status(spark: SparkSession, root: str, out_dir: str, available_now: bool = True,
                    processing_time: str | None = "5 seconds",
                    max_files: int | None = None) -> DataFrame:
    """Incident table keyed by incident id, merged with every micro-batch.

    Each batch writes its own status rows; reading takes each row once, also if
    several batches hold it, and makes the incidents' records of them.
    """
    path = f"{out_dir}/table"

    def write(batch: DataFrame, batch_id: int) -> None:
        state.append_delta(inc.merge_rows(batch), path, batch_id)

    rows = stream_feed(spark, root, "emergency_data", max_files_per_trigger=max_files)
    w = rows.writeStream.foreachBatch(write)
    _run(w, f"{out_dir}/checkpoint", available_now, processing_time, "incident_status")
    return inc.summarize(state.read_merged(spark, path, INCIDENT_SCHEMA, inc.merge_rows))


# ---------------------------------------------------------------- sessions

SESSION_SCHEMA = T.StructType([
    T.StructField("device_id", T.StringType()),
    T.StructField("session_start", T.TimestampType()),
    T.StructField("session_end", T.TimestampType()),
    T.StructField("readings", T.LongType())])


def device_sessions(spark: SparkSession, root: str, out_dir: str, gap_s: float = 600,
                    available_now: bool = True, processing_time: str | None = "1 minute",
                    max_files: int | None = None) -> DataFrame:
    """Activity sessions per device, refolded as late readings merge or split them.

    Each batch writes the sessions of its own readings.  Reading merges all
    of them: spans closer than the gap join, so the result always equals the
    sessions of all readings read so far, however they were split.
    """
    path = f"{out_dir}/table"

    def write(batch: DataFrame, batch_id: int) -> None:
        state.append_delta(dev.sessions(batch, gap_s).select(*SESSION_SCHEMA.names), path,
                           batch_id)

    rows = stream_feed(spark, root, "vehicle_data", max_files_per_trigger=max_files)
    w = rows.writeStream.foreachBatch(write)
    _run(w, f"{out_dir}/checkpoint", available_now, processing_time, "device_sessions")
    return state.read_merged(spark, path, SESSION_SCHEMA,
                             lambda d: dev.merge_sessions(d, gap_s).select(*SESSION_SCHEMA.names))
