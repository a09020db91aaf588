"""Volume roll-ups across the five feed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..feeds import FEED_NAMES
from ..sources.tables import read_feed


def daily_feed_volumes(spark: SparkSession, root: str) -> DataFrame:
    """Rows per feed and UTC day (NULL day for rows without a time).

    The five tables are projected to (feed, day) and counted in one grouped
    aggregation; each task pre-aggregates, so one row per feed, day and task
    crosses the shuffle.
    """
    parts = [read_feed(spark, root, f).select(F.lit(f).alias("feed"),
                                              F.to_date("timestamp").alias("day"))
             for f in FEED_NAMES]
    u = parts[0]
    for p in parts[1:]:
        u = u.unionByName(p)
    return u.groupBy("feed", "day").agg(F.count(F.lit(1)).alias("rows"))


def feed_counts_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Per feed and day (level 0), per feed (level 1) and overall (level 2).

    Each table is reduced to one row per day first; the subtotals are summed
    from those few rows, and feeds with no rows still get a level-1 zero.
    """
    daily = daily_feed_volumes(spark, root)
    names = spark.createDataFrame([(f,) for f in FEED_NAMES], "feed string")
    per_feed = (names.join(daily.groupBy("feed").agg(F.sum("rows").alias("rows")), "feed", "left")
                .select("feed", F.coalesce("rows", F.lit(0)).cast("long").alias("rows")))
    level0 = daily.select(F.lit(0).alias("level"), "feed", "day", "rows")
    level1 = per_feed.select(F.lit(1).alias("level"), "feed",
                             F.lit(None).cast("date").alias("day"), "rows")
    level2 = per_feed.agg(F.sum("rows").cast("long").alias("rows")).select(
        F.lit(2).alias("level"), F.lit(None).cast("string").alias("feed"),
        F.lit(None).cast("date").alias("day"), "rows")
    return level0.unionByName(level1).unionByName(level2)


FEED_COUNTS_ROLLUP_SQL = """
WITH u AS (SELECT 'vehicle_data' AS feed, CAST(timestamp AS DATE) AS day FROM vehicle_data
           UNION ALL SELECT 'gps_data', CAST(timestamp AS DATE) FROM gps_data
           UNION ALL SELECT 'traffic_data', CAST(timestamp AS DATE) FROM traffic_data
           UNION ALL SELECT 'weather_data', CAST(timestamp AS DATE) FROM weather_data
           UNION ALL SELECT 'emergency_data', CAST(timestamp AS DATE) FROM emergency_data),
l0 AS (SELECT 0 AS level, feed, day, count(*) AS rows FROM u GROUP BY feed, day),
names AS (SELECT * FROM (VALUES ('vehicle_data'), ('gps_data'), ('traffic_data'),
                                ('weather_data'), ('emergency_data')) v(feed)),
l1 AS (SELECT 1 AS level, n.feed, CAST(NULL AS DATE) AS day,
              CAST(coalesce(sum(l0.rows), 0) AS BIGINT) AS rows
       FROM names n LEFT JOIN l0 ON n.feed = l0.feed GROUP BY n.feed),
l2 AS (SELECT 2 AS level, CAST(NULL AS VARCHAR) AS feed, CAST(NULL AS DATE) AS day,
              CAST(sum(rows) AS BIGINT) AS rows FROM l1)
SELECT CAST(level AS INTEGER) AS level, feed, day, rows FROM l0
UNION ALL SELECT CAST(level AS INTEGER), feed, day, rows FROM l1
UNION ALL SELECT CAST(level AS INTEGER), feed, day, rows FROM l2
"""
