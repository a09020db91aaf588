"""The monitoring page's queries over the stored feed tables.

Each job takes a session and the folder holding the tables and returns a lazy
DataFrame.  The SQL constants state the same results in plain SQL; the test
suite runs them on DuckDB and compares.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..feeds import FEED_NAMES, FEEDS
from ..operators import dashboard as ops
from ..operators.layout import holding_newest, read_newest
from ..session import pin_result_settings
from ..sources.tables import read_feed, table_path

TIMELINE_ROWS = 300
RECENT_ROWS = 20
TOP_DEVICES = 10


def vehicle_count(spark: SparkSession, root: str) -> DataFrame:
    """Rows of vehicle_data, for the vehicle count tile."""
    return ops.count_rows(read_feed(spark, root, "vehicle_data"))


def gps_count(spark: SparkSession, root: str) -> DataFrame:
    return ops.count_rows(read_feed(spark, root, "gps_data"))


def traffic_count(spark: SparkSession, root: str) -> DataFrame:
    """Camera captures (rows), not distinct cameras."""
    return ops.count_rows(read_feed(spark, root, "traffic_data"))


def weather_count(spark: SparkSession, root: str) -> DataFrame:
    return ops.count_rows(read_feed(spark, root, "weather_data"))


def emergency_count(spark: SparkSession, root: str) -> DataFrame:
    """Incident rows of any status."""
    return ops.count_rows(read_feed(spark, root, "emergency_data"))


def feed_counts(spark: SparkSession, root: str) -> DataFrame:
    """The five count tiles as one table (feed, c)."""
    return ops.counts_by_table({f: read_feed(spark, root, f) for f in FEED_NAMES})


def weather_condition_counts(spark: SparkSession, root: str) -> DataFrame:
    return ops.group_counts(read_feed(spark, root, "weather_data"), "weather_condition")


def weather_condition_shares(spark: SparkSession, root: str) -> DataFrame:
    return ops.group_shares(read_feed(spark, root, "weather_data"), "weather_condition")


def incident_type_counts(spark: SparkSession, root: str) -> DataFrame:
    return ops.group_counts(read_feed(spark, root, "emergency_data"), "type")


def _newest(spark: SparkSession, root: str, feed: str, n: int) -> DataFrame:
    """Rows of a feed that include its n newest, without other dates if it is in time layout."""
    pin_result_settings(spark)
    return read_newest(spark, table_path(root, feed), FEEDS[feed].stored_schema, n)


def speed_timeline(spark: SparkSession, root: str) -> DataFrame:
    return ops.newest(_newest(spark, root, "vehicle_data", TIMELINE_ROWS), TIMELINE_ROWS,
                      ["timestamp", "speed"])


def temperature_timeline(spark: SparkSession, root: str) -> DataFrame:
    return ops.newest(_newest(spark, root, "weather_data", TIMELINE_ROWS), TIMELINE_ROWS,
                      ["timestamp", "temperature"])


def recent_vehicle_events(spark: SparkSession, root: str) -> DataFrame:
    return ops.newest(_newest(spark, root, "vehicle_data", RECENT_ROWS), RECENT_ROWS,
                      ["device_id", "timestamp", "speed", "location"])


def speed_timeline_ascending(spark: SparkSession, root: str) -> DataFrame:
    return ops.timeline_ascending(_newest(spark, root, "vehicle_data", TIMELINE_ROWS),
                                  TIMELINE_ROWS, "speed")


def temperature_timeline_ascending(spark: SparkSession, root: str) -> DataFrame:
    return ops.timeline_ascending(_newest(spark, root, "weather_data", TIMELINE_ROWS),
                                  TIMELINE_ROWS, "temperature")


def top_active_devices(spark: SparkSession, root: str) -> DataFrame:
    return ops.top_groups(read_feed(spark, root, "vehicle_data"), "device_id", TOP_DEVICES)


def page(tables: dict[str, DataFrame]) -> DataFrame:
    """The whole page, one row per entry of a panel, from the feed tables with event_date.

    Panels 'feed', 'weather_condition' and 'incident_type' have label and count;
    'speed', 'temperature' and 'recent' have pos (1 is the newest), timestamp and
    value; 'recent' also has the device as its label, and location.
    """
    def counted(panel: str, counts: DataFrame) -> DataFrame:
        return counts.toDF("label", "count").select(F.lit(panel).alias("panel"), "label", "count")

    def listed(feed: str, value: str, panels: dict[str, int]) -> DataFrame:
        """The newest rows of a feed, in each panel up to its number; they are looked for once."""
        n = max(panels.values())
        rows = ops.newest_ranked(holding_newest(tables[feed], n), n,
                                 ["timestamp", "device_id", value, "location"])
        shown = [F.when(F.col("rank") <= most, F.lit(panel)) for panel, most in panels.items()]
        recent = F.col("panel") == "recent"
        return rows.withColumn("panel", F.explode(F.array_compact(F.array(*shown)))).select(
            "panel", F.col("rank").alias("pos"), "timestamp", F.col(value).alias("value"),
            F.when(recent, F.col("device_id")).alias("label"),
            F.when(recent, F.col("location")).alias("location"))

    parts = [
        counted("feed", ops.counts_by_table(tables)),
        counted("weather_condition", ops.group_counts(tables["weather_data"], "weather_condition")),
        counted("incident_type", ops.group_counts(tables["emergency_data"], "type")),
        listed("vehicle_data", "speed", {"speed": TIMELINE_ROWS, "recent": RECENT_ROWS}),
        listed("weather_data", "temperature", {"temperature": TIMELINE_ROWS})]
    whole = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return whole.select("panel", "label", "pos", "count", "timestamp", "value", "location")


VEHICLE_COUNT_SQL = "SELECT count(*) AS c FROM vehicle_data"
GPS_COUNT_SQL = "SELECT count(*) AS c FROM gps_data"
TRAFFIC_COUNT_SQL = "SELECT count(*) AS c FROM traffic_data"
WEATHER_COUNT_SQL = "SELECT count(*) AS c FROM weather_data"
EMERGENCY_COUNT_SQL = "SELECT count(*) AS c FROM emergency_data"

FEED_COUNTS_SQL = """
SELECT 'vehicle_data' AS feed, count(*) AS c FROM vehicle_data
UNION ALL SELECT 'gps_data', count(*) FROM gps_data
UNION ALL SELECT 'traffic_data', count(*) FROM traffic_data
UNION ALL SELECT 'weather_data', count(*) FROM weather_data
UNION ALL SELECT 'emergency_data', count(*) FROM emergency_data
"""

WEATHER_CONDITION_COUNTS_SQL = """
SELECT weather_condition, count(*) AS count FROM weather_data GROUP BY weather_condition
"""

WEATHER_CONDITION_SHARES_SQL = """
SELECT weather_condition, count(*) AS count,
       CAST(count(*) AS DOUBLE) / sum(count(*)) OVER () AS share
FROM weather_data GROUP BY weather_condition
"""

INCIDENT_TYPE_COUNTS_SQL = "SELECT type, count(*) AS count FROM emergency_data GROUP BY type"

SPEED_TIMELINE_SQL = """
SELECT timestamp, speed FROM vehicle_data
ORDER BY timestamp DESC NULLS FIRST, id DESC LIMIT 300
"""

TEMPERATURE_TIMELINE_SQL = """
SELECT timestamp, temperature FROM weather_data
ORDER BY timestamp DESC NULLS FIRST, id DESC LIMIT 300
"""

RECENT_VEHICLE_EVENTS_SQL = """
SELECT device_id, timestamp, speed, location FROM vehicle_data
ORDER BY timestamp DESC NULLS FIRST, id DESC LIMIT 20
"""

SPEED_TIMELINE_ASCENDING_SQL = """
SELECT CAST(row_number() OVER (ORDER BY timestamp ASC NULLS LAST, id ASC) AS INTEGER) AS pos,
       timestamp, speed
FROM (SELECT id, timestamp, speed FROM vehicle_data
      ORDER BY timestamp DESC NULLS FIRST, id DESC LIMIT 300) t
"""

TEMPERATURE_TIMELINE_ASCENDING_SQL = """
SELECT CAST(row_number() OVER (ORDER BY timestamp ASC NULLS LAST, id ASC) AS INTEGER) AS pos,
       timestamp, temperature
FROM (SELECT id, timestamp, temperature FROM weather_data
      ORDER BY timestamp DESC NULLS FIRST, id DESC LIMIT 300) t
"""

TOP_ACTIVE_DEVICES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY readings DESC, device_id ASC) AS INTEGER) AS rank,
       device_id, readings
FROM (SELECT device_id, count(*) AS readings FROM vehicle_data
      WHERE device_id IS NOT NULL GROUP BY device_id
      ORDER BY readings DESC, device_id ASC LIMIT 10) t
"""
