"""Declarations of the telemetry feeds.

Each feed is declared once: its columns in stored order, their Spark types and
the character limits the store enforces.  The parsing schema, the stored
schema and the length rules are all derived from these declarations, so adding
a feed means adding one ``FeedSpec``.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T


@dataclass(frozen=True)
class Column:
    name: str
    dtype: T.DataType
    max_chars: int | None = None  # limit in characters for bounded text


@dataclass(frozen=True)
class FeedSpec:
    """One feed: its table name, bus topic and declared message fields."""

    name: str
    columns: tuple[Column, ...]
    topic: str = ""
    key: str = "id"
    time_column: str = "timestamp"
    stamp_column: str = "processed_at"
    extra: dict = field(default_factory=dict)

    @property
    def topic_name(self) -> str:
        return self.topic or self.name

    @property
    def field_names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def message_schema(self) -> T.StructType:
        """Fields carried on the bus (no ingest stamp)."""
        return T.StructType([T.StructField(c.name, c.dtype, True) for c in self.columns])

    @property
    def stored_schema(self) -> T.StructType:
        """Columns of the stored table: message fields plus the ingest stamp."""
        return T.StructType(
            list(self.message_schema.fields)
            + [T.StructField(self.stamp_column, T.TimestampType(), True)]
        )

    @property
    def stored_names(self) -> list[str]:
        return self.field_names + [self.stamp_column]

    @property
    def bounded_text(self) -> list[Column]:
        return [c for c in self.columns if c.max_chars is not None]

    def with_topic(self, topic: str) -> "FeedSpec":
        return FeedSpec(self.name, self.columns, topic, self.key, self.time_column,
                        self.stamp_column, dict(self.extra))


S, D, I, TS = T.StringType(), T.DoubleType(), T.IntegerType(), T.TimestampType()

# Column lists and character limits of the five stored feed tables
# (ids, devices and locations hold 100 characters, other short text 50,
# snapshot and description are unbounded).
VEHICLE = FeedSpec("vehicle_data", (
    Column("id", S, 100), Column("device_id", S, 100), Column("timestamp", TS),
    Column("location", S, 100), Column("speed", D), Column("direction", S, 50),
    Column("brand", S, 50), Column("model", S, 50),
))
GPS = FeedSpec("gps_data", (
    Column("id", S, 100), Column("device_id", S, 100), Column("timestamp", TS),
    Column("speed", D), Column("direction", S, 50), Column("vehicle_type", S, 50),
))
TRAFFIC = FeedSpec("traffic_data", (
    Column("id", S, 100), Column("device_id", S, 100), Column("timestamp", TS),
    Column("location", S, 100), Column("camera_id", S, 50), Column("snapshot", S),
))
WEATHER = FeedSpec("weather_data", (
    Column("id", S, 100), Column("device_id", S, 100), Column("timestamp", TS),
    Column("location", S, 100), Column("temperature", D), Column("weather_condition", S, 50),
    Column("precipitation", D), Column("wind_speed", D), Column("humidity", I),
    Column("air_quality_index", D),
))
EMERGENCY = FeedSpec("emergency_data", (
    Column("id", S, 100), Column("device_id", S, 100), Column("incident_id", S, 100),
    Column("timestamp", TS), Column("location", S, 100), Column("type", S, 50),
    Column("status", S, 50), Column("description", S),
))

FEEDS: dict[str, FeedSpec] = {f.name: f for f in (VEHICLE, GPS, TRAFFIC, WEATHER, EMERGENCY)}
FEED_NAMES: list[str] = list(FEEDS)

# Envelope of a bus record, as a Kafka source or its file capture delivers it.
MESSAGE_SCHEMA = T.StructType([
    T.StructField("topic", S, True),
    T.StructField("partition", I, True),
    T.StructField("offset", T.LongType(), True),
    T.StructField("timestamp", TS, True),
    T.StructField("timestampType", I, True),
    T.StructField("key", T.BinaryType(), True),
    T.StructField("value", T.BinaryType(), True),
])

JOURNEY_SCHEMA = T.StructType([
    T.StructField("journey_id", T.LongType(), True),
    T.StructField("device_id", S, True),
    T.StructField("start_time", TS, True),
    T.StructField("origin_lat", D, True),
    T.StructField("origin_lon", D, True),
    T.StructField("dest_lat", D, True),
    T.StructField("dest_lon", D, True),
])

STEP_SCHEMA = T.StructType([
    T.StructField("journey_id", T.LongType(), True),
    T.StructField("device_id", S, True),
    T.StructField("seq", I, True),
    T.StructField("gap_s", I, True),
    T.StructField("dlat_e6", I, True),
    T.StructField("dlon_e6", I, True),
])
