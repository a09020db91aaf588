"""Approximate monitoring figures, cheap to refresh over very large tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..feeds import FEED_NAMES
from ..operators import sketches as ops
from ..sources.tables import read_feed

SPEED_PROBABILITIES = [0.5, 0.9, 0.99]


def approx_distinct_devices(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct devices per feed, from one grouped sketch aggregation."""
    parts = [read_feed(spark, root, f).select(F.lit(f).alias("feed"), "device_id")
             for f in FEED_NAMES]
    u = parts[0]
    for p in parts[1:]:
        u = u.unionByName(p)
    est = u.groupBy("feed").agg(
        F.approx_count_distinct("device_id", ops.DISTINCT_RSD).cast("long").alias("n"))
    names = spark.createDataFrame([(f,) for f in FEED_NAMES], "feed string")
    return names.join(est, "feed", "left").select(
        "feed", F.coalesce("n", F.lit(0)).cast("long").alias("approx_devices"))


def approx_distinct_cameras(spark: SparkSession, root: str) -> DataFrame:
    return ops.approx_distinct(read_feed(spark, root, "traffic_data"), "camera_id",
                               "approx_cameras")


def approx_speed_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return ops.approx_quantiles(read_feed(spark, root, "vehicle_data"), "speed",
                                SPEED_PROBABILITIES)


def approx_top_devices(spark: SparkSession, root: str) -> DataFrame:
    top = ops.heavy_hitters(read_feed(spark, root, "vehicle_data"), "device_id", 10)
    return top.withColumnRenamed("est_count", "est_readings")
