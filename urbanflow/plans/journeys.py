"""Journey reports rebuilt from journey_steps and journeys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..feeds import EMERGENCY, FEEDS
from ..functions.ids import random_uuid
from ..functions.location import format_location, latitude
from ..operators import journeys as ops
from ..session import new_run_dir, stored
from ..sources.bus import publish
from ..sources.tables import conform, read_feed, read_journeys, read_steps

# Destination latitude of the arrival test on stored vehicle readings.
ARRIVAL_LATITUDE = 21.5


def track(spark: SparkSession, root: str) -> DataFrame:
    return ops.rebuild(read_steps(spark, root), read_journeys(spark, root))


def rebuild_clock(spark: SparkSession, root: str) -> DataFrame:
    return track(spark, root).select("journey_id", "seq", "timestamp")


def rebuild_track(spark: SparkSession, root: str) -> DataFrame:
    return track(spark, root).select("journey_id", "seq", "latitude", "longitude")


def until_arrival(spark: SparkSession, root: str) -> DataFrame:
    return ops.until_arrival(track(spark, root))


def journey_arrival(spark: SparkSession, root: str) -> DataFrame:
    return ops.arrival_report(track(spark, root), read_journeys(spark, root))


def journey_distance(spark: SparkSession, root: str) -> DataFrame:
    return ops.track_lengths(track(spark, root), read_journeys(spark, root))


def journey_eta(spark: SparkSession, root: str) -> DataFrame:
    """The time left at each step at the average pace so far, beside the time it really took."""
    return ops.arrival_estimates(track(spark, root))


def publish_journeys(spark: SparkSession, root: str, bootstrap_servers: str | None = None
                     ) -> DataFrame:
    """Publish five feed messages for each step that a journey takes before it arrives.

    Returns one row per message. Ids are random; the messages are stored before
    they are sent, so a repeated task sends the same ids again. Without servers,
    they go to a file capture per topic in the shared folder.
    """
    steps = ops.before_arrival(track(spark, root)).select(
        "journey_id", "seq", "device_id", "timestamp",
        format_location("latitude", "longitude").alias("location"))
    specs = list(FEEDS.values())
    rows = steps.withColumn("topic", F.explode(F.array(*(F.lit(s.topic_name) for s in specs))))
    located = F.col("topic").isin([s.topic_name for s in specs if "location" in s.field_names])
    incident = F.col("topic") == EMERGENCY.topic_name
    messages = stored(rows.select(
        "topic", "journey_id", "seq", random_uuid().alias("id"), "device_id",
        F.when(incident, random_uuid()).alias("incident_id"), "timestamp",
        F.when(located, F.col("location")).alias("location")), "messages")
    out = None if bootstrap_servers else new_run_dir(spark, "published")
    for spec in specs:
        own = conform(messages.where(F.col("topic") == spec.topic_name), spec.message_schema)
        publish(own, spec, None, bootstrap_servers, out and f"{out}/{spec.topic_name}")
    return messages


def at_destination(spark: SparkSession, root: str, max_lat: float = ARRIVAL_LATITUDE
                   ) -> DataFrame:
    """Vehicle readings at or south of ``max_lat`` (longitude ignored)."""
    v = read_feed(spark, root, "vehicle_data")
    return v.where(latitude("location") <= F.lit(max_lat)).select("id")


_TRACK = """
WITH s AS (SELECT DISTINCT journey_id, seq, gap_s, dlat_e6, dlon_e6 FROM journey_steps),
t AS (SELECT s.journey_id, j.device_id, s.seq, j.start_time, j.origin_lat, j.origin_lon,
             j.dest_lat,
             sum(coalesce(s.gap_s, 0)) OVER w AS secs, sum(s.dlat_e6) OVER w AS dlat,
             sum(s.dlon_e6) OVER w AS dlon
      FROM s JOIN journeys j ON s.journey_id = j.journey_id
      WINDOW w AS (PARTITION BY s.journey_id ORDER BY s.seq ROWS UNBOUNDED PRECEDING)),
track AS (SELECT journey_id, device_id, seq, origin_lat, origin_lon, dest_lat,
                 start_time + to_microseconds(CAST(secs AS BIGINT) * 1000000) AS timestamp,
                 (round(origin_lat * 1000000) + dlat) / 1e6 AS latitude,
                 (round(origin_lon * 1000000) + dlon) / 1e6 AS longitude
          FROM t),
arr AS (SELECT *, CASE WHEN dest_lat > origin_lat THEN latitude >= dest_lat
                       ELSE latitude <= dest_lat END AS a FROM track),
firsts AS (SELECT journey_id, count(*) AS steps, min(seq) FILTER (WHERE a) AS stop
           FROM arr GROUP BY journey_id)
"""

REBUILD_CLOCK_SQL = _TRACK + "SELECT journey_id, seq, timestamp FROM track"

REBUILD_TRACK_SQL = _TRACK + "SELECT journey_id, seq, latitude, longitude FROM track"

UNTIL_ARRIVAL_SQL = _TRACK + """
SELECT arr.journey_id, arr.seq, arr.latitude, arr.longitude
FROM arr JOIN firsts ON arr.journey_id = firsts.journey_id
WHERE firsts.stop IS NULL OR arr.seq < firsts.stop
"""

JOURNEY_ARRIVAL_SQL = _TRACK + """
SELECT f.journey_id, j.device_id, f.stop AS arrival_seq, a.timestamp AS arrival_time, f.steps
FROM firsts f JOIN journeys j ON f.journey_id = j.journey_id
LEFT JOIN arr a ON a.journey_id = f.journey_id AND a.seq = f.stop
"""

JOURNEY_ETA_SQL = _TRACK + """,
kept AS (
  SELECT a.*, j.start_time, stopped.timestamp AS arrival_time,
         CASE WHEN a.dest_lat > a.origin_lat THEN 1 ELSE -1 END AS heading
  FROM arr AS a JOIN firsts AS f ON a.journey_id = f.journey_id
  JOIN journeys AS j ON j.journey_id = a.journey_id
  LEFT JOIN arr AS stopped ON stopped.journey_id = a.journey_id AND stopped.seq = f.stop
  WHERE a.dest_lat IS NOT NULL AND (f.stop IS NULL OR a.seq < f.stop))
SELECT journey_id, seq, timestamp,
       CASE WHEN heading * (latitude - origin_lat) > 0
            THEN (epoch_us(timestamp) - epoch_us(start_time)) / 1e6 * abs(dest_lat - latitude)
                 / (heading * (latitude - origin_lat)) END AS eta_s,
       (epoch_us(arrival_time) - epoch_us(timestamp)) / 1e6 AS actual_s
FROM kept
"""

JOURNEY_DISTANCE_SQL = _TRACK + """,
legs AS (SELECT journey_id, device_id, latitude, longitude,
                coalesce(lag(latitude) OVER w, origin_lat) AS la0,
                coalesce(lag(longitude) OVER w, origin_lon) AS lo0
         FROM track WINDOW w AS (PARTITION BY journey_id ORDER BY seq))
SELECT journey_id, device_id, count(*) AS steps,
       sum(2 * 6371.0088 * asin(sqrt(pow(sin(radians(latitude - la0) / 2), 2)
           + cos(radians(la0)) * cos(radians(latitude))
             * pow(sin(radians(longitude - lo0) / 2), 2)))) AS distance_km
FROM legs GROUP BY journey_id, device_id
"""

_DEC = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$"

AT_DESTINATION_SQL = f"""
SELECT id FROM (SELECT id, trim(split_part(location, ',', 1)) AS a FROM vehicle_data) t
WHERE regexp_full_match(a, '{_DEC}') AND TRY_CAST(a AS DOUBLE) <= 21.5
"""
