"""Reports that combine feeds of the same tick."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import ticks as ops
from ..sources.tables import read_feed


def tick_join(spark: SparkSession, root: str) -> DataFrame:
    f = {n: read_feed(spark, root, n) for n in
         ("vehicle_data", "gps_data", "traffic_data", "weather_data", "emergency_data")}
    return ops.tick_rows(f["vehicle_data"], f["gps_data"], f["traffic_data"], f["weather_data"],
                         f["emergency_data"])


def speed_by_weather_condition(spark: SparkSession, root: str) -> DataFrame:
    return ops.speed_by_condition(read_feed(spark, root, "vehicle_data"),
                                  read_feed(spark, root, "weather_data"))


def incident_weather_crosstab(spark: SparkSession, root: str) -> DataFrame:
    return ops.incidents_by_condition(read_feed(spark, root, "emergency_data"),
                                      read_feed(spark, root, "weather_data"))


def _latest_per_tick(table: str, cols: str) -> str:
    return f"""(SELECT device_id, timestamp, {cols} FROM (
      SELECT *, row_number() OVER (PARTITION BY device_id, timestamp ORDER BY id DESC) AS rn
      FROM {table} WHERE timestamp IS NOT NULL) x WHERE rn = 1)"""


TICK_JOIN_SQL = f"""
WITH g AS {_latest_per_tick('gps_data', 'speed AS gps_speed')},
t AS {_latest_per_tick('traffic_data', 'camera_id')},
w AS {_latest_per_tick('weather_data', 'weather_condition, temperature')},
e AS (SELECT device_id, timestamp, count(*) AS incidents FROM emergency_data
      WHERE timestamp IS NOT NULL GROUP BY 1, 2)
SELECT v.id, v.device_id, v.timestamp, v.speed, g.gps_speed, t.camera_id,
       w.weather_condition, w.temperature, coalesce(e.incidents, 0) AS incidents
FROM vehicle_data v
LEFT JOIN g ON v.device_id = g.device_id AND v.timestamp = g.timestamp
LEFT JOIN t ON v.device_id = t.device_id AND v.timestamp = t.timestamp
LEFT JOIN w ON v.device_id = w.device_id AND v.timestamp = w.timestamp
LEFT JOIN e ON v.device_id = e.device_id AND v.timestamp = e.timestamp
WHERE v.timestamp IS NOT NULL
"""

SPEED_BY_WEATHER_CONDITION_SQL = f"""
WITH w AS {_latest_per_tick('weather_data', 'weather_condition')}
SELECT w.weather_condition, count(*) AS readings,
       avg(CASE WHEN NOT isnan(v.speed) THEN v.speed END) AS avg_speed
FROM vehicle_data v
LEFT JOIN w ON v.device_id = w.device_id AND v.timestamp = w.timestamp
GROUP BY w.weather_condition
"""

INCIDENT_WEATHER_CROSSTAB_SQL = f"""
WITH w AS {_latest_per_tick('weather_data', 'weather_condition')}
SELECT w.weather_condition,
       count(*) FILTER (WHERE e.type = 'Accident') AS accident,
       count(*) FILTER (WHERE e.type = 'Fire') AS fire,
       count(*) FILTER (WHERE e.type = 'Flood') AS flood,
       count(*) FILTER (WHERE e.type = 'Earthquake') AS earthquake,
       count(*) FILTER (WHERE e.type IS NULL
                        OR e.type NOT IN ('Accident', 'Fire', 'Flood', 'Earthquake')) AS other,
       count(*) AS total
FROM emergency_data e
LEFT JOIN w ON e.device_id = w.device_id AND e.timestamp = w.timestamp
GROUP BY w.weather_condition
"""
