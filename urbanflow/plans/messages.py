"""Jobs over bus records: decoding, parsing, delay monitoring and publishing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..feeds import FEED_NAMES, FEEDS, FeedSpec
from ..functions.ids import natural_id
from ..functions.payload import (decode_value, encode_columns, encode_messages, parse_payload,
                                 parse_struct)
from ..session import new_run_dir
from ..sources.bus import capture_stream, publish, records_of
from ..sources.tables import read_feed, read_messages, table_path
from ..streaming.batches import write_batch
from ..streaming.ingest import read_batches
from ..operators.quality import seen_records
from .ingest import RECORD_KEY

MAX_DELAY_S = 600  # a record is late when the bus got it over ten minutes after event time


def distinct_records(messages: DataFrame, topics: list[str]) -> DataFrame:
    """One row per record (topic, partition, offset) of the listed topics."""
    return messages.where(F.col("topic").isin(topics)).dropDuplicates(RECORD_KEY)


def parse_weather_payloads(spark: SparkSession, root: str, feed: str = "weather_data"
                           ) -> DataFrame:
    """Every distinct weather record with its parsed fields and a malformed flag."""
    spec = FEEDS[feed]
    recs = distinct_records(read_messages(spark, root), [spec.topic_name])
    parsed = parse_payload(recs, spec, keep=("partition", "offset"))
    return parsed.select("partition", "offset", *spec.field_names, "malformed")


_TIME_FIELDS = T.StructType([T.StructField("id", T.StringType()),
                             T.StructField("timestamp", T.TimestampType())])


def late_records(messages: DataFrame, topics: list[str], max_delay_s: float = MAX_DELAY_S
                 ) -> DataFrame:
    """Records whose broker time is over ``max_delay_s`` after their event time.

    Copies of a record are identical rows, so the late ones are found first and
    only those are de-duplicated: the shuffle carries the few late records,
    not the whole bus.
    """
    recs = messages.where(F.col("topic").isin(topics))
    p = parse_struct(F.col("_text"), _TIME_FIELDS)
    d = recs.select(*RECORD_KEY, F.col("timestamp").alias("broker_time"),
                    decode_value("value").alias("_text")).withColumn("_p", p)
    d = d.select(*RECORD_KEY, F.col("_p.id").alias("id"),
                 F.col("_p.timestamp").alias("event_time"), "broker_time")
    delay = (F.unix_micros("broker_time") - F.unix_micros("event_time")).cast("double") / 1e6
    late = (d.withColumn("delay_s", delay)
            .where(F.col("event_time").isNotNull() & (F.col("delay_s") > F.lit(float(max_delay_s))))
            .select(*RECORD_KEY, "id", "event_time", "broker_time", "delay_s"))
    return late.dropDuplicates(RECORD_KEY)


def late_messages(spark: SparkSession, root: str) -> DataFrame:
    topics = [FEEDS[f].topic_name for f in FEED_NAMES]
    return late_records(read_messages(spark, root), topics)


def topic_publish(spark: SparkSession, root: str, feed: str = "weather_data",
                  topic: str | None = None) -> DataFrame:
    """Publish a stored feed table to a file capture of its topic; returns what was written."""
    spec = FEEDS[feed]
    capture = f"{new_run_dir(spark, 'publish')}/{spec.topic_name}"
    publish(read_feed(spark, root, spec), spec, topic, capture_path=capture)
    return spark.read.parquet(capture).select("topic", "value")


SOURCE_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()), T.StructField("timestamp", T.TimestampType()),
    T.StructField("value", T.StringType()),
])


def topic_source(spark: SparkSession, root: str, topics: list[str] | None = None) -> DataFrame:
    """Read the capture's records as a stream from the start; one row per distinct record.

    Copies of a record within a micro-batch collapse; a copy arriving in a
    later batch is dropped by a lookup of the keys written so far that lie in
    the batch's own range of offsets.  Each batch is written once under its id, so a
    replay adds nothing.
    """
    topics = topics or [FEEDS[f].topic_name for f in FEED_NAMES]
    out = new_run_dir(spark, "source")
    path = f"{out}/records"
    stream = records_of(capture_stream(spark, table_path(root, "feed_messages")), topics)

    def write(batch: DataFrame, batch_id: int) -> None:
        fresh = batch.dropDuplicates(RECORD_KEY).persist()
        try:
            earlier = read_batches(batch.sparkSession, path, SOURCE_SCHEMA, before=batch_id)
            write_batch(fresh.join(seen_records(earlier, fresh), RECORD_KEY, "left_anti"), path,
                        batch_id)
        finally:
            fresh.unpersist()

    q = (stream.writeStream.foreachBatch(write)
         .option("checkpointLocation", f"{out}/checkpoint")
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return read_batches(spark, path, SOURCE_SCHEMA)


def fan_out(wide: DataFrame, feeds: list[FeedSpec], defaults: dict[str, object] | None = None,
            id_column: str = "id") -> DataFrame:
    """Split a wide per-tick table into one message per row and feed.

    Each feed takes the columns of its declaration that the wide table has;
    the others are NULL, or their ``defaults``.  Every message gets an id
    derived from the wide row's id and the feed, so a replay repeats ids; so is
    the incident id of emergency messages where the table has none.
    All five messages of a row come from one ``explode``; the table is read
    once.
    """
    defaults = defaults or {}
    have = set(wide.columns)
    msgs = []
    for spec in feeds:
        values = {}
        for c in spec.columns:
            if c.name == "id":
                v = natural_id(id_column, prefix=f"{spec.name}:")
            elif c.name == "incident_id" and c.name not in have and c.name not in defaults:
                v = natural_id(id_column, prefix="incident:")
            elif c.name in have:
                v = F.col(c.name)
                if c.name in defaults:
                    v = F.coalesce(v, F.lit(defaults[c.name]))
            else:
                v = F.lit(defaults.get(c.name))
            values[c.name] = v.cast(c.dtype)
        msgs.append(F.struct(F.lit(spec.topic_name).alias("topic"),
                             encode_columns(spec, values).alias("value")))
    return wide.select(F.explode(F.array(*msgs)).alias("m")).select("m.topic", "m.value")


# Value given to GPS messages that carry no vehicle type.
FAN_OUT_DEFAULTS = {"vehicle_type": "private"}


def fan_out_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Vehicle readings split into messages of all five feeds."""
    wide = read_feed(spark, root, "vehicle_data")
    return fan_out(wide, [FEEDS[f] for f in FEED_NAMES], FAN_OUT_DEFAULTS)


__all__ = ["encode_messages", "fan_out", "fan_out_feeds", "late_messages", "late_records",
           "parse_weather_payloads", "topic_publish", "topic_source"]
