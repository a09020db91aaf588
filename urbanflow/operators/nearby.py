"""Finding what else was known about a place and time when something happened.

``last_known`` joins each event with the last earlier row of its device, and
``nearest_device`` with the nearest other device. Both match rows by time
buckets as long as the look-back, so a busy device or city is spread over many
tasks and no event meets rows from other times.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import stored
from .journeys import EARTH_RADIUS_KM, haversine_km
from .ordered import running_sum

# Sides of the cells that are searched one after the other, as chords of a sphere of
# radius 1: about 3, 25, 200 and 1,600 km, then everywhere.
CELLS = (0.0005, 0.004, 0.032, 0.256, 2.0)
_COUNT_BUCKET_S = 10


def _two_buckets(at: Column, span: int) -> Column:
    """The buckets that times from ``at - span`` to ``at`` lie in; all in microseconds."""
    last = F.floor(at / F.lit(span))
    return F.explode(F.array(last - 1, last))


def last_known(events: DataFrame, readings: DataFrame, columns: Sequence[str], lookback_s: int,
               key: str = "incident_id", at: str = "opened_at") -> DataFrame:
    """Events with the columns of the last reading that their device sent up to then.

    That is the one with the largest timestamp from ``lookback_s`` before the
    event up to it, both included, ties by largest id. Its values are taken as
    they are; without such a reading, or a device, they are NULL.
    """
    span, time = lookback_s * 1_000_000, F.unix_micros("timestamp")
    wanted = events.where(F.col("device_id").isNotNull()).select(
        key, "device_id", F.unix_micros(at).alias("_at"),
        _two_buckets(F.unix_micros(at), span).alias("_bucket"))
    sent = readings.where("device_id IS NOT NULL AND timestamp IS NOT NULL").select(
        "device_id", time.alias("_time"), F.floor(time / F.lit(span)).alias("_bucket"),
        F.col("id").alias("_id"), F.struct(*columns).alias("_values"))
    near = wanted.join(sent, ["device_id", "_bucket"]).where(
        F.col("_time").between(F.col("_at") - span, F.col("_at")))
    last = near.groupBy(key).agg(F.max_by("_values", F.struct("_time", "_id")).alias("_last"))
    return events.join(last, key, "left").select(
        *(events[c] for c in events.columns), *(F.col(f"_last.{c}").alias(c) for c in columns))


def _standing(readings: DataFrame, span: int) -> DataFrame:
    """Located readings with the time ``_until`` which (exclusive) they are their device's newest."""
    time = F.unix_micros("timestamp")
    rows = readings.where("device_id IS NOT NULL AND timestamp IS NOT NULL AND latitude IS NOT NULL "
                          "AND longitude IS NOT NULL").select(
        "device_id", "id", "latitude", "longitude", time.alias("_time"),
        F.floor(time / F.lit(span)).alias("_bucket"))
    following = F.lead("_time").over(Window.partitionBy("device_id", "_bucket").orderBy("_time", "id"))
    # After a bucket's last row comes the first of the next bucket, or none in time.
    firsts = rows.groupBy("device_id", (F.col("_bucket") - 1).alias("_bucket")).agg(
        F.min("_time").alias("_first"))
    rows = rows.withColumn("_next", following).join(firsts, ["device_id", "_bucket"], "left")
    until = F.least(F.coalesce("_next", "_first"), F.col("_time") + F.lit(span + 1))
    return rows.withColumn("_until", until).where("_time < _until").drop("_next", "_first", "id")


def _present(events: DataFrame, standing: DataFrame, key: str) -> DataFrame:
    """(key, _devices): how many devices stand somewhere at the time of each event."""
    changes = standing.select(F.explode(F.array(
        F.struct(F.col("_time").alias("_at"), F.lit(1).alias("_change")),
        F.struct(F.col("_until").alias("_at"), F.lit(-1).alias("_change")))).alias("c"))
    changes = changes.groupBy("c._at").agg(F.sum("c._change").alias("_change"))
    both = changes.unionByName(events.select(key, "_at"), allowMissingColumns=True)
    both = both.withColumns({"_one": F.lit(1), "_last": F.col(key).isNotNull()})
    counted = running_sum(both, ["_one"], ["_at", "_last"],
                          {"_devices": F.coalesce("_change", F.lit(0))},
                          F.floor(F.col("_at") / F.lit(_COUNT_BUCKET_S * 1_000_000)),
                          nullable_keys=False)
    return counted.where("_last").select(key, "_devices")


def _cell(size: float) -> list[Column]:
    """The cell of a place in space: no pole or date line cuts neighbours apart."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    return [F.floor(x / F.lit(size)) for x in
            (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))]


def _nearest_within(events: DataFrame, standing: DataFrame, size: float, span: int,
                    key: str) -> DataFrame:
    """Events with the nearest device in their cell and the cells around it."""
    axes = ["_x", "_y", "_z"]
    wanted = events.select("*", *(c.alias(a) for c, a in zip(_cell(size), axes, strict=True)),
                           _two_buckets(F.col("_at"), span).alias("_bucket"))
    for axis in axes:
        around = F.array(*(F.col(axis) + i for i in (-1, 0, 1)))
        wanted = wanted.withColumn(axis, F.explode(around))
    others = standing.select("_bucket", "_time", "_until", F.col("device_id").alias("_other"),
                             F.col("latitude").alias("_lat"), F.col("longitude").alias("_lon"),
                             *(c.alias(a) for c, a in zip(_cell(size), axes, strict=True)))
    met = wanted.join(others, ["_bucket", *axes]).where(
        "_at >= _time AND _at < _until AND NOT (device_id <=> _other)")
    km = haversine_km(F.col("latitude"), F.col("longitude"), F.col("_lat"), F.col("_lon"))
    best = met.groupBy(key).agg(F.min(F.struct(km.alias("km"), "_other", "_time")).alias("_best"))
    return events.join(best, key, "left")


def nearest_device(events: DataFrame, readings: DataFrame, max_age_s: int,
                   key: str = "incident_id", at: str = "opened_at") -> DataFrame:
    """Events with the number of other devices about and the nearest of them.

    Events and readings have device_id, latitude and longitude. Each device stands
    at its newest located reading (ties by largest id) from ``max_age_s`` before
    the event up to it, both included. Distances are great circles in km, ties by
    smallest device_id. Cells of growing size are searched around each event until
    the nearest device found is nearer than any place outside of them.
    """
    span = max_age_s * 1_000_000
    standing = stored(_standing(readings, span), "standing")
    events = events.where("latitude IS NOT NULL AND longitude IS NOT NULL").select(
        key, at, "device_id", "latitude", "longitude", F.unix_micros(at).alias("_at"))
    own = last_known(events.select(key, at, "device_id"), readings.where(
        "latitude IS NOT NULL AND longitude IS NOT NULL").withColumn("_own", F.lit(1)),
        ["_own"], max_age_s, key, at).select(key, F.coalesce("_own", F.lit(0)).alias("_own"))
    left = stored(events.join(_present(events, standing, key), key).join(own, key)
                  .withColumn("candidates", F.col("_devices") - F.col("_own")), "events")
    found = [left.where("candidates = 0").withColumn("_best", F.lit(None).cast(
        "struct<km:double,_other:string,_time:bigint>"))]
    left = left.where("candidates > 0")
    for size in CELLS:
        step = stored(_nearest_within(left, standing, size, span, key), "nearest")
        # An arc is longer than its chord; places outside the cells are a chord of size away.
        sure = 2 * F.sin(F.col("_best.km") / (2 * EARTH_RADIUS_KM)) <= size
        settled = F.coalesce(sure, F.lit(False)) | F.lit(size >= 2)
        found.append(step.where(settled))
        left = step.where(~settled).drop("_best")
        if left.isEmpty():
            break
    whole = found[0]
    for more in found[1:]:
        whole = whole.unionByName(more)
    return whole.select(key, at, F.col("candidates").cast("long").alias("candidates"),
                        F.col("_best._other").alias("nearest_device_id"),
                        F.col("_best.km").alias("distance_km"),
                        F.timestamp_micros("_best._time").alias("seen_at"))
