"""Incident status reports over emergency_data."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ..functions.location import DECIMAL_PATTERN, parse_location
from ..operators import incidents as ops
from ..operators.nearby import last_known, nearest_device
from ..sources.tables import read_feed

# Instant at which open incidents are measured.
OPEN_AS_OF = datetime(2026, 4, 1, 0, 0, 0)
LOOKBACK_S = 600  # how old a device's last reading may be to describe an incident
MAX_AGE_S = 900  # how old a vehicle's last position may be


def incident_records(spark: SparkSession, root: str) -> DataFrame:
    """Current record per incident, merged from every stored emergency row."""
    return ops.summarize(read_feed(spark, root, "emergency_data"))


def incident_latest_status(spark: SparkSession, root: str) -> DataFrame:
    return incident_records(spark, root).select(*ops.REPORT_COLUMNS)


def open_incidents(spark: SparkSession, root: str, as_of: datetime = OPEN_AS_OF) -> DataFrame:
    return ops.open_incidents(incident_records(spark, root), as_of)


def incident_context(spark: SparkSession, root: str, lookback_s: int = LOOKBACK_S) -> DataFrame:
    """Each incident's first report, with what its device last sent before it."""
    file = ops.first_reports(read_feed(spark, root, "emergency_data"))
    for feed, columns in (("vehicle_data", ["speed"]),
                          ("weather_data", ["weather_condition", "temperature"]),
                          ("traffic_data", ["camera_id", "snapshot"])):
        file = last_known(file, read_feed(spark, root, feed), columns, lookback_s)
    return file


def incident_nearest_vehicle(spark: SparkSession, root: str, max_age_s: int = MAX_AGE_S
                             ) -> DataFrame:
    """The nearest other vehicle on the road when each incident was first reported."""
    return nearest_device(parse_location(ops.first_reports(read_feed(spark, root, "emergency_data"))),
                          parse_location(read_feed(spark, root, "vehicle_data")), max_age_s)


def incident_resolution_time(spark: SparkSession, root: str) -> DataFrame:
    return ops.resolution_times(read_feed(spark, root, "emergency_data"))


_LATEST = """
SELECT incident_id, device_id, type, status, timestamp AS last_timestamp, opened_at, updates
FROM (SELECT *,
             row_number() OVER (PARTITION BY incident_id
                                ORDER BY timestamp DESC NULLS LAST, processed_at DESC,
                                         id DESC) AS rn,
             min(timestamp) OVER (PARTITION BY incident_id) AS opened_at,
             count(*) OVER (PARTITION BY incident_id) AS updates
      FROM emergency_data WHERE incident_id IS NOT NULL) t
WHERE rn = 1
"""

INCIDENT_LATEST_STATUS_SQL = _LATEST

OPEN_INCIDENTS_SQL = f"""
SELECT incident_id, device_id, type, opened_at,
       (epoch_us(TIMESTAMP '2026-04-01 00:00:00') - epoch_us(opened_at)) / 1e6 AS open_s
FROM ({_LATEST}) l WHERE status = 'Active'
"""

INCIDENT_RESOLUTION_TIME_SQL = """
SELECT incident_id, min(timestamp) AS opened_at,
       min(timestamp) FILTER (WHERE status = 'Resolved') AS resolved_at,
       (epoch_us(min(timestamp) FILTER (WHERE status = 'Resolved'))
        - epoch_us(min(timestamp))) / 1e6 AS resolution_s
FROM emergency_data WHERE incident_id IS NOT NULL AND timestamp IS NOT NULL
GROUP BY incident_id HAVING count(*) FILTER (WHERE status = 'Resolved') > 0
"""


_FIRST_REPORTS = """
WITH first_reports AS (
  SELECT incident_id, device_id, type, location, timestamp AS opened_at
  FROM (SELECT *, row_number() OVER (PARTITION BY incident_id ORDER BY timestamp, id) AS place
        FROM emergency_data WHERE incident_id IS NOT NULL AND timestamp IS NOT NULL) AS rows
  WHERE place = 1)
"""


def _last_sent(feed: str) -> str:
    return f"""
LEFT JOIN (
  SELECT f.incident_id, s.*, row_number() OVER (
    PARTITION BY f.incident_id ORDER BY s.timestamp DESC, s.id DESC) AS place
  FROM first_reports AS f JOIN {feed} AS s ON s.device_id = f.device_id
   AND s.timestamp BETWEEN f.opened_at - INTERVAL 600 SECOND AND f.opened_at
) AS {feed[0]} ON {feed[0]}.incident_id = r.incident_id AND {feed[0]}.place = 1"""


INCIDENT_CONTEXT_SQL = _FIRST_REPORTS + """
SELECT r.*, v.speed, w.weather_condition, w.temperature, t.camera_id, t.snapshot
FROM first_reports AS r""" + "".join(map(_last_sent, ("vehicle_data", "weather_data", "traffic_data")))


def _coordinate(part: int) -> str:
    text = f"trim(split_part(location, ',', {part}))"
    pattern = DECIMAL_PATTERN.replace(r"\z", "$")
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN TRY_CAST({text} AS DOUBLE) END"


INCIDENT_NEAREST_VEHICLE_SQL = _FIRST_REPORTS + f""",
reports AS (SELECT *, {_coordinate(1)} AS lat, {_coordinate(2)} AS lon FROM first_reports),
readings AS (SELECT *, {_coordinate(1)} AS lat, {_coordinate(2)} AS lon FROM vehicle_data),
newest AS (
  SELECT r.incident_id, v.device_id, v.timestamp AS seen_at,
         2 * 6371.0088 * asin(sqrt(pow(sin(radians(v.lat - r.lat) / 2), 2) + cos(radians(r.lat))
           * cos(radians(v.lat)) * pow(sin(radians(v.lon - r.lon) / 2), 2))) AS km,
         row_number() OVER (PARTITION BY r.incident_id, v.device_id
                            ORDER BY v.timestamp DESC, v.id DESC) AS place
  FROM reports AS r JOIN readings AS v ON v.device_id IS DISTINCT FROM r.device_id
   AND v.timestamp BETWEEN r.opened_at - INTERVAL 900 SECOND AND r.opened_at
  WHERE v.device_id IS NOT NULL AND v.lat IS NOT NULL AND v.lon IS NOT NULL),
best AS (
  SELECT *, count(*) OVER (PARTITION BY incident_id) AS candidates,
         row_number() OVER (PARTITION BY incident_id ORDER BY km, device_id) AS rank
  FROM newest WHERE place = 1)
SELECT r.incident_id, r.opened_at, coalesce(b.candidates, 0) AS candidates,
       b.device_id AS nearest_device_id, b.km AS distance_km, b.seen_at
FROM reports AS r LEFT JOIN best AS b ON b.incident_id = r.incident_id AND b.rank = 1
WHERE r.lat IS NOT NULL AND r.lon IS NOT NULL
"""
