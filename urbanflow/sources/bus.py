"""The message bus: reading records as a stream and publishing tables to topics.

A live bus is read with Spark's Kafka source.  Offline, a file capture (Parquet
files with the same envelope columns: topic, partition, offset, timestamp,
timestampType, key, value) stands in for it and gives the same schema, so every
job downstream runs unchanged on either.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..feeds import MESSAGE_SCHEMA, FeedSpec
from ..functions.payload import decode_value, encode_messages
from ..session import exists, pin_result_settings
from .tables import conform, stream_parquet


def kafka_stream(spark: SparkSession, bootstrap_servers: str, topics: Sequence[str],
                 starting_offsets: str = "earliest", max_offsets_per_trigger: int | None = None,
                 min_partitions: int | None = None, options: dict | None = None) -> DataFrame:
    """Records of the listed topics from a Kafka cluster, as a stream.

    Needs the Kafka connector on the classpath.  ``startingOffsets`` applies on
    the first run only; later runs resume from the checkpoint.
    """
    pin_result_settings(spark)
    r = (spark.readStream.format("kafka")
         .option("kafka.bootstrap.servers", bootstrap_servers)
         .option("subscribe", ",".join(topics))
         .option("startingOffsets", starting_offsets))
    if max_offsets_per_trigger:
        r = r.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    if min_partitions:
        r = r.option("minPartitions", min_partitions)
    for k, v in (options or {}).items():
        r = r.option(k, v)
    return conform(r.load(), MESSAGE_SCHEMA)


def capture_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None
                   ) -> DataFrame:
    """Records of a file capture (a Parquet file, folder or glob), as a stream."""
    return stream_parquet(spark, path, MESSAGE_SCHEMA, max_files_per_trigger)


def records_of(stream: DataFrame, topics: Sequence[str]) -> DataFrame:
    """Envelope with the value decoded to text, for the listed topics only.

    Key and timestampType are dropped; invalid UTF-8 bytes become U+FFFD and
    nothing is trimmed.
    """
    return (stream.where(F.col("topic").isin(list(topics)))
            .select("topic", "partition", "offset", "timestamp",
                    decode_value("value").alias("value")))


def publish(df: DataFrame, spec: FeedSpec, topic: str | None = None,
            bootstrap_servers: str | None = None, capture_path: str | None = None) -> DataFrame:
    """Write a feed table to its topic, one JSON message per row, key empty.

    With ``bootstrap_servers`` the messages go to Kafka; with ``capture_path``
    they are appended to a file capture, with offsets that go on from those
    already there.  Returns the messages written.
    """
    messages = encode_messages(df, spec, topic)
    if bootstrap_servers:
        (messages.write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
         .save())
    if capture_path:
        first = 0
        if exists(df.sparkSession, capture_path):
            last = df.sparkSession.read.schema(MESSAGE_SCHEMA).parquet(capture_path)
            first = (last.agg(F.max("offset")).first()[0] or 0) + 1
        # The row's number has its task in the upper bits and its place below.
        row, place = F.monotonically_increasing_id(), (1 << 33) - 1
        records = messages.withColumns({
            "partition": F.shiftright(row, 33).cast("int"),
            "offset": row.bitwiseAND(F.lit(place)) + F.lit(first),
            "timestamp": F.current_timestamp(), "timestampType": F.lit(0),
            "key": F.lit(None).cast("binary")})
        conform(records, MESSAGE_SCHEMA).write.mode("append").parquet(capture_path)
    return messages
