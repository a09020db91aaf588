"""Incidents joined with earlier readings and other vehicles, against comparing everything."""

import os
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from support import assert_same_rows, data_root, duck_frame

from urbanflow.operators.nearby import last_known, nearest_device
from urbanflow.plans import incidents

START = datetime(2026, 3, 2)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", [
    (incidents.incident_context, incidents.INCIDENT_CONTEXT_SQL),
    (incidents.incident_nearest_vehicle, incidents.INCIDENT_NEAREST_VEHICLE_SQL)])
def test_incident_jobs_match_sql_over_all_pairs(spark, folder, job, sql):
    root = os.path.join(data_root(), folder)
    assert_same_rows(job(spark, root), duck_frame(root, sql))


@pytest.fixture(scope="module")
def places(spark):
    """Made-up events and readings over the whole globe, with one busy device and many ties."""
    random = np.random.default_rng(4)

    def rows(n, near):
        out = []
        for i in range(n):
            lat = float(random.choice([90, -90, 0, 10.5])) if i % 7 == 0 else float(
                random.normal(41, near))
            lon = float(random.choice([180, -180, 179.999])) if i % 5 == 0 else float(
                random.normal(2, near))
            out.append((f"r{i:04}", None if i % 31 == 0 else "busy" if i % 3 == 0 else f"d{i % 40}",
                        None if i % 37 == 0 else START + timedelta(seconds=int(random.integers(0, 500)) * 10),
                        lat, None if i % 29 == 0 else lon, float(i)))
        return out

    columns = "id string, device_id string, timestamp timestamp, latitude double, longitude double, v double"
    events = spark.createDataFrame(rows(150, 0.01), columns).where("timestamp IS NOT NULL")
    events = events.withColumnsRenamed({"id": "incident_id", "timestamp": "opened_at"}).drop("v")
    return events.cache(), spark.createDataFrame(rows(1500, 0.3), columns).cache()


def newest_up_to(at, readings, seconds):
    low = at - timedelta(seconds=seconds)
    return max((r for r in readings if r.timestamp is not None and low <= r.timestamp <= at),
               key=lambda r: (r.timestamp, r.id), default=None)


def test_last_known_values_match_brute_force(places):
    events, readings = places
    rows = readings.collect()
    for r in last_known(events, readings, ["v"], 300).collect():
        last = newest_up_to(r.opened_at, [x for x in rows if r.device_id and x.device_id == r.device_id], 300)
        assert r.v == (last and last.v)


def test_nearest_device_matches_brute_force(places):
    events, readings = places
    located = [r for r in readings.collect() if r.device_id and r.longitude is not None]
    got = {r.incident_id: r for r in nearest_device(events, readings, 600).collect()}
    located_events = [e for e in events.collect() if e.longitude is not None]
    assert len(got) == len(located_events)
    for e in located_events:
        others = {r.device_id for r in located} - {e.device_id}
        stands = [s for d in others if (s := newest_up_to(
            e.opened_at, [r for r in located if r.device_id == d], 600))]
        row = got[e.incident_id]
        assert row.candidates == len(stands)

        def km(s):
            a, b, c, d = map(np.radians, (e.latitude, e.longitude, s.latitude, s.longitude))
            h = np.sin((c - a) / 2) ** 2 + np.cos(a) * np.cos(c) * np.sin((d - b) / 2) ** 2
            return 2 * 6371.0088 * np.arcsin(np.sqrt(h))

        if stands:
            assert row.distance_km == pytest.approx(min(map(km, stands)), abs=1e-6)
            (own,) = [s for s in stands if s.device_id == row.nearest_device_id]
            assert own.timestamp == row.seen_at and km(own) == pytest.approx(row.distance_km, abs=1e-6)
        else:
            assert row.nearest_device_id is None and row.seen_at is None


def test_no_events_and_no_readings(places):
    events, readings = places
    assert nearest_device(events.limit(0), readings, 600).count() == 0
    alone = nearest_device(events, readings.limit(0), 600)
    assert alone.where("candidates = 0 AND distance_km IS NULL").count() == events.where(
        F.col("longitude").isNotNull()).count()
