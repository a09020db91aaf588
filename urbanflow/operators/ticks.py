"""Combining feeds per tick.

Rows of different feeds belong to one tick when device_id and timestamp are
equal.  Each side feed is first reduced to one row per tick (the row with the
largest id) or a count per tick, with map-side partial aggregation; the joins
then run on (device_id, timestamp), which spreads a busy device over many
tasks because its ticks differ in time.  Adaptive execution splits a tick key
that is still too large.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TICK = ["device_id", "timestamp"]


def one_per_tick(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row per tick: the values of the row with the largest id."""
    best = F.max(F.struct(F.col("id"), *[F.col(c) for c in columns])).alias("_best")
    return (df.where(F.col("timestamp").isNotNull())
            .groupBy(*TICK).agg(best)
            .select(*TICK, *[F.col("_best").getField(c).alias(c) for c in columns]))


def rows_per_tick(df: DataFrame, name: str) -> DataFrame:
    return (df.where(F.col("timestamp").isNotNull())
            .groupBy(*TICK).agg(F.count(F.lit(1)).alias(name)))


def attach(left: DataFrame, per_tick: DataFrame) -> DataFrame:
    """Left-join per-tick values; NULL device or time matches nothing."""
    return left.join(per_tick, TICK, "left")


def tick_rows(vehicle: DataFrame, gps: DataFrame, traffic: DataFrame, weather: DataFrame,
              emergency: DataFrame) -> DataFrame:
    """One wide row per timed vehicle reading with its tick's other feeds."""
    v = vehicle.where(F.col("timestamp").isNotNull()).select("id", *TICK, "speed")
    g = one_per_tick(gps, ["speed"]).withColumnRenamed("speed", "gps_speed")
    t = one_per_tick(traffic, ["camera_id"])
    w = one_per_tick(weather, ["weather_condition", "temperature"])
    e = rows_per_tick(emergency, "incidents")
    out = attach(attach(attach(attach(v, g), t), w), e)
    return out.select("id", *TICK, "speed", "gps_speed", "camera_id", "weather_condition",
                      "temperature", F.coalesce("incidents", F.lit(0)).alias("incidents"))


def speed_by_condition(vehicle: DataFrame, weather: DataFrame) -> DataFrame:
    """Vehicle readings and their mean speed under each tick's weather condition."""
    w = one_per_tick(weather, ["weather_condition"])
    v = attach(vehicle.select(*TICK, "speed"), w)
    speed = F.when(~F.isnan("speed"), F.col("speed"))
    return v.groupBy("weather_condition").agg(
        F.count(F.lit(1)).alias("readings"), F.avg(speed).alias("avg_speed"))


# Incident types with a column of their own; every other type counts as other.
CROSSTAB_TYPES = ["Accident", "Fire", "Flood", "Earthquake"]


def incidents_by_condition(emergency: DataFrame, weather: DataFrame) -> DataFrame:
    """Incident counts by type (columns) under each weather condition (rows)."""
    w = one_per_tick(weather, ["weather_condition"])
    e = attach(emergency.select(*TICK, "type"), w)
    named = [F.count(F.when(F.col("type") == t, 1)).alias(t.lower()) for t in CROSSTAB_TYPES]
    other = F.count(F.when(~F.col("type").isin(CROSSTAB_TYPES) | F.col("type").isNull(), 1))
    return e.groupBy("weather_condition").agg(
        *named, other.alias("other"), F.count(F.lit(1)).alias("total"))
