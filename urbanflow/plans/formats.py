"""Text and identifier transforms applied to whole tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..functions.ids import random_uuid
from ..functions.location import format_location, latitude, longitude
from ..functions.timefmt import format_event_time
from ..sources.tables import read_feed, read_journeys, read_steps


def parse_location(spark: SparkSession, root: str) -> DataFrame:
    v = read_feed(spark, root, "vehicle_data")
    return v.select("id", latitude("location").alias("latitude"),
                    longitude("location").alias("longitude"))


def format_journey_locations(spark: SparkSession, root: str) -> DataFrame:
    """Origin and destination of each journey as ``"lat,lon"`` text."""
    j = read_journeys(spark, root)
    return j.select("journey_id",
                    format_location("origin_lat", "origin_lon").alias("origin_location"),
                    format_location("dest_lat", "dest_lon").alias("dest_location"))


def format_event_times(spark: SparkSession, root: str) -> DataFrame:
    v = read_feed(spark, root, "vehicle_data")
    return v.select("id", format_event_time("timestamp").alias("event_time_text"))


def assign_step_ids(spark: SparkSession, root: str) -> DataFrame:
    """A new random UUID for every journey step row, repeated rows included."""
    s = read_steps(spark, root)
    return s.select("journey_id", "seq", random_uuid().alias("step_uid"))


_DEC = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$"

PARSE_LOCATION_SQL = f"""
SELECT id,
       CASE WHEN regexp_full_match(a, '{_DEC}') THEN TRY_CAST(a AS DOUBLE) END AS latitude,
       CASE WHEN regexp_full_match(b, '{_DEC}') THEN TRY_CAST(b AS DOUBLE) END AS longitude
FROM (SELECT id, trim(split_part(location, ',', 1)) AS a,
             trim(split_part(location, ',', 2)) AS b FROM vehicle_data) t
"""

FORMAT_LOCATION_SQL = """
SELECT journey_id,
       CAST(origin_lat AS VARCHAR) || ',' || CAST(origin_lon AS VARCHAR) AS origin_location,
       CAST(dest_lat AS VARCHAR) || ',' || CAST(dest_lon AS VARCHAR) AS dest_location
FROM journeys
"""

FORMAT_EVENT_TIME_SQL = """
SELECT id, CASE WHEN microsecond(timestamp) % 1000000 = 0
                THEN strftime(timestamp, '%Y-%m-%dT%H:%M:%S')
                ELSE strftime(timestamp, '%Y-%m-%dT%H:%M:%S.%f') END AS event_time_text
FROM vehicle_data
"""
