"""Journeys rebuilt from delta-encoded steps.

Steps carry the seconds since the previous step and the displacement in
micro-degrees.  Times and positions are running sums per journey in seq
order; they are computed with the bucketed running sum, so even a journey with
a very large number of steps is spread over several tasks.  Sums stay in whole
seconds and micro-degrees until the final division, so they are exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .ordered import BUCKET, running_sum

SEQ_BUCKET = 4096  # steps per bucket of a journey's running sums
EARTH_RADIUS_KM = 6371.0088  # mean earth radius for great-circle lengths


def seq_bucket(size: int = SEQ_BUCKET) -> Column:
    return F.floor(F.col("seq") / F.lit(size))


def rebuild(steps: DataFrame, journeys: DataFrame, bucket_size: int = SEQ_BUCKET) -> DataFrame:
    """Every distinct step with its rebuilt time (``timestamp``) and position.

    Steps are partitioned once by (journey, seq range); copies are dropped and
    running sums taken inside that partitioning, and the per-range totals are
    joined back on the same keys.  The journeys table is then joined once; it
    leaves the rows partitioned by journey, which every later per-journey step
    (first arrival, cut-off, lengths) reuses without another shuffle.  Also
    returns ``first_step`` and the previous position (``prev_latitude``,
    ``prev_longitude``), the origin for the first step.
    """
    s = (steps.select("journey_id", "seq", "gap_s", "dlat_e6", "dlon_e6")
         .where(F.col("journey_id").isNotNull() & F.col("seq").isNotNull())
         .withColumn(BUCKET, seq_bucket(bucket_size))
         .repartition("journey_id", BUCKET)
         .dropDuplicates(["journey_id", BUCKET, "seq"]))
    s = running_sum(s, ["journey_id"], ["seq"], {
        "_secs": F.coalesce(F.col("gap_s").cast("long"), F.lit(0)),
        "_dlat": F.col("dlat_e6").cast("long"),
        "_dlon": F.col("dlon_e6").cast("long"),
        "_n": F.lit(1).cast("long"),
    }, None, nullable_keys=False)
    j = journeys.select("journey_id", "device_id", "start_time", "origin_lat", "origin_lon",
                        "dest_lat")
    d = s.join(j, "journey_id")
    lat0 = F.round(F.col("origin_lat") * F.lit(1_000_000)).cast("long")
    lon0 = F.round(F.col("origin_lon") * F.lit(1_000_000)).cast("long")
    first = F.col("_n") == 1
    lat, lon = lat0 + F.col("_dlat"), lon0 + F.col("_dlon")
    return d.select(
        "journey_id", "device_id", "seq", "start_time", "origin_lat", "origin_lon", "dest_lat",
        F.timestamp_micros(F.unix_micros("start_time") + F.col("_secs") * F.lit(1_000_000))
        .alias("timestamp"),
        (lat / F.lit(1e6)).alias("latitude"),
        (lon / F.lit(1e6)).alias("longitude"),
        first.alias("first_step"),
        F.when(first, F.col("origin_lat"))
        .otherwise((lat - F.col("dlat_e6")) / F.lit(1e6)).alias("prev_latitude"),
        F.when(first, F.col("origin_lon"))
        .otherwise((lon - F.col("dlon_e6")) / F.lit(1e6)).alias("prev_longitude"),
    )


def arrived(lat: Column | str = "latitude") -> Column:
    """At or beyond the destination latitude in the journey's direction.

    A journey heads north when its destination lies north of its origin,
    else south.  With no destination latitude it never arrives.
    """
    la = F.col(lat) if isinstance(lat, str) else lat
    north = F.col("dest_lat") > F.col("origin_lat")
    return F.coalesce(F.when(north, la >= F.col("dest_lat")).otherwise(la <= F.col("dest_lat")),
                      F.lit(False))


def until_arrival(track: DataFrame) -> DataFrame:
    """Steps before each journey's first arrived step (all steps if it never arrives).

    The first arrival is a window minimum per journey: the track is already
    partitioned by journey, so this adds no shuffle and computes the track once.
    """
    stop = F.min(F.when(arrived(), F.col("seq"))).over(Window.partitionBy("journey_id"))
    t = track.withColumn("_stop", stop)
    keep = F.col("_stop").isNull() | (F.col("seq") < F.col("_stop"))
    return t.where(keep).select("journey_id", "seq", "latitude", "longitude")


def before_arrival(track: DataFrame) -> DataFrame:
    """The steps that until_arrival keeps, all columns, with ``arrival_time`` (NULL if never).

    First arrivals are aggregated before they are joined back, so a very long
    journey can be spread over several tasks.
    """
    firsts = track.groupBy("journey_id").agg(F.min(F.when(
        arrived(), F.struct("seq", "timestamp"))).alias("_first"))
    kept = track.join(firsts, "journey_id").where("_first IS NULL OR seq < _first.seq")
    return kept.withColumn("arrival_time", F.col("_first.timestamp")).drop("_first")


def arrival_estimates(track: DataFrame) -> DataFrame:
    """Per step before arrival, the seconds left at the journey's average pace and in truth.

    Only latitude counts. ``eta_s`` is NULL while the vehicle is no nearer than
    at its start, ``actual_s`` if it never arrives. No later step changes an
    estimate. Journeys without a destination latitude are left out.
    """
    steps = before_arrival(track.where(F.col("dest_lat").isNotNull()))
    north = F.col("dest_lat") > F.col("origin_lat")
    covered = F.when(north, F.col("latitude") - F.col("origin_lat")).otherwise(
        F.col("origin_lat") - F.col("latitude"))
    left = F.abs(F.col("dest_lat") - F.col("latitude"))

    def seconds(later: str, earlier: str) -> Column:
        return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1e6)

    return steps.select("journey_id", "seq", "timestamp", F.when(
        covered > 0, seconds("timestamp", "start_time") * left / covered).alias("eta_s"),
        seconds("arrival_time", "timestamp").alias("actual_s"))


def arrival_report(track: DataFrame, journeys: DataFrame) -> DataFrame:
    firsts = track.groupBy("journey_id", "device_id").agg(
        F.count(F.lit(1)).alias("steps"),
        F.min(F.when(arrived(), F.struct(F.col("seq").alias("seq"),
                                         F.col("timestamp").alias("ts")))).alias("_first"))
    return firsts.select(
        "journey_id", "device_id",
        F.col("_first").getField("seq").alias("arrival_seq"),
        F.col("_first").getField("ts").alias("arrival_time"),
        "steps")


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column,
                 radius: float = EARTH_RADIUS_KM) -> Column:
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp, dl = F.radians(lat2 - lat1), F.radians(lon2 - lon1)
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return F.lit(2 * radius) * F.asin(F.sqrt(a))


def track_lengths(track: DataFrame, journeys: DataFrame) -> DataFrame:
    """Great-circle length of each journey from its origin through its steps."""
    legs = track.select("journey_id", "device_id", haversine_km(
        F.col("prev_latitude"), F.col("prev_longitude"), F.col("latitude"),
        F.col("longitude")).alias("_km"))
    return legs.groupBy("journey_id", "device_id").agg(
        F.count(F.lit(1)).alias("steps"), F.sum("_km").alias("distance_km"))
