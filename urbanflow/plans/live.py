"""Continuously updated views, run to the end of the available input.

Each job reads the stored tables as streams into a fresh folder under the
cluster's shared folder and returns the final state.  The library functions
in :mod:`urbanflow.streaming` take ``available_now=False`` and a trigger
period to keep running instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import new_run_dir
from ..streaming import arrival, live, refresh


def live_counts(spark: SparkSession, root: str) -> DataFrame:
    return live.live_counts(spark, root, new_run_dir(spark, "live-counts"))


def live_latest(spark: SparkSession, root: str) -> DataFrame:
    return live.live_latest(spark, root, new_run_dir(spark, "live-latest"))


def stream_hourly_feed_volumes(spark: SparkSession, root: str) -> DataFrame:
    return live.hourly_volumes(spark, root, new_run_dir(spark, "hourly-volumes"))


def stream_device_latest(spark: SparkSession, root: str) -> DataFrame:
    return live.device_latest(spark, root, new_run_dir(spark, "device-latest"))


def stream_incident_status(spark: SparkSession, root: str) -> DataFrame:
    return live.incident_status(spark, root, new_run_dir(spark, "incident-status"))


def stream_device_sessions(spark: SparkSession, root: str) -> DataFrame:
    return live.device_sessions(spark, root, new_run_dir(spark, "device-sessions"))


def stream_until_arrival(spark: SparkSession, root: str) -> DataFrame:
    return arrival.stream_until_arrival(spark, root, new_run_dir(spark, "until-arrival"))


def dashboard_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Every figure of the monitoring page, as the refresh job publishes it."""
    return refresh.refresh(spark, root, new_run_dir(spark, "dashboard"))


LIVE_COUNTS_SQL = """
WITH names AS (SELECT * FROM (VALUES ('vehicle_data'), ('gps_data'), ('traffic_data'),
                                     ('weather_data'), ('emergency_data')) v(grp)),
feeds AS (
  SELECT 'vehicle_data' AS grp, count(*) AS c FROM vehicle_data
  UNION ALL SELECT 'gps_data', count(*) FROM gps_data
  UNION ALL SELECT 'traffic_data', count(*) FROM traffic_data
  UNION ALL SELECT 'weather_data', count(*) FROM weather_data
  UNION ALL SELECT 'emergency_data', count(*) FROM emergency_data)
SELECT 'feed' AS view, n.grp, coalesce(f.c, 0) AS count FROM names n LEFT JOIN feeds f USING (grp)
UNION ALL
SELECT 'weather_condition', weather_condition, count(*) FROM weather_data GROUP BY 2
UNION ALL
SELECT 'incident_type', type, count(*) FROM emergency_data GROUP BY 2
"""

LIVE_LATEST_SQL = """
SELECT CAST(row_number() OVER (ORDER BY timestamp DESC NULLS FIRST, id DESC) AS INTEGER) AS rank,
       device_id, timestamp, speed, location
FROM (SELECT * FROM vehicle_data ORDER BY timestamp DESC NULLS FIRST, id DESC LIMIT 20) t
"""

STREAM_HOURLY_FEED_VOLUMES_SQL = "\nUNION ALL\n".join(f"""
SELECT '{f}' AS feed, date_trunc('hour', timestamp) AS window_start,
       date_trunc('hour', timestamp) + INTERVAL 1 HOUR AS window_end, count(*) AS rows
FROM {f} WHERE timestamp IS NOT NULL GROUP BY 2, 3""" for f in
    ["vehicle_data", "gps_data", "traffic_data", "weather_data", "emergency_data"])

STREAM_DEVICE_LATEST_SQL = """
SELECT device_id, id, timestamp, location, speed FROM (
  SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY timestamp DESC, id DESC) AS rn
  FROM vehicle_data WHERE timestamp IS NOT NULL) t
WHERE rn = 1
"""
