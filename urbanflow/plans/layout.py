"""Rewriting a feed table in time layout, and SQL over the registered feed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..feeds import FEED_NAMES, FEEDS
from ..operators.layout import read_time_layout, write_time_layout
from ..session import new_run_dir
from ..sources.tables import read_feed


def time_layout(spark: SparkSession, root: str, feed: str = "vehicle_data",
                out_path: str | None = None) -> DataFrame:
    """Rewrite a feed table partitioned by event date; returns the rewritten table."""
    path = out_path or f"{new_run_dir(spark, 'layout')}/{feed}"
    write_time_layout(read_feed(spark, root, feed), path)
    return read_time_layout(spark, path, FEEDS[feed].stored_schema)


def register_feeds(spark: SparkSession, root: str, feeds: list[str] | None = None) -> None:
    """Register the feed tables as temporary views under their names."""
    for f in feeds or FEED_NAMES:
        read_feed(spark, root, f).createOrReplaceTempView(f)


def run_sql(spark: SparkSession, root: str, statement: str) -> DataFrame:
    """Run one SQL statement over the feed tables registered by name."""
    register_feeds(spark, root)
    return spark.sql(statement)


FEED_DEVICES_STATEMENT = """
SELECT feed, COUNT(*) AS readings, COUNT(DISTINCT device_id) AS devices
FROM (
  SELECT 'vehicle_data' AS feed, device_id FROM vehicle_data
  UNION ALL SELECT 'gps_data', device_id FROM gps_data
  UNION ALL SELECT 'traffic_data', device_id FROM traffic_data
  UNION ALL SELECT 'weather_data', device_id FROM weather_data
  UNION ALL SELECT 'emergency_data', device_id FROM emergency_data
) AS all_feeds
GROUP BY feed
"""


def sql_over_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Readings and devices of each feed."""
    return run_sql(spark, root, FEED_DEVICES_STATEMENT)


SQL_OVER_FEEDS_SQL = FEED_DEVICES_STATEMENT

TIME_LAYOUT_SQL = "SELECT *, CAST(timestamp AS DATE) AS event_date FROM vehicle_data"
