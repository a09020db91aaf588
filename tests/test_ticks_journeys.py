from datetime import datetime

from urbanflow.feeds import EMERGENCY, GPS, JOURNEY_SCHEMA, STEP_SCHEMA, TRAFFIC, VEHICLE, WEATHER
from urbanflow.operators import journeys as jops
from urbanflow.operators import ticks


def test_tick_rows_rules(spark):
    t1, t2 = datetime(2026, 3, 2, 1), datetime(2026, 3, 2, 2)
    # Made-up feed rows for two ticks of device d.
    v = spark.createDataFrame([("v1", "d", t1, None, 10.0, None, None, None, t1),
                               ("v2", "d", t1, None, 11.0, None, None, None, t1),
                               ("v3", "d", None, None, 12.0, None, None, None, t1),
                               ("v4", "d", t2, None, 13.0, None, None, None, t2)],
                              VEHICLE.stored_schema)
    g = spark.createDataFrame([("g1", "d", t1, 50.0, None, None, t1),
                               ("g9", "d", t1, 59.0, None, None, t1),
                               ("g5", "d", None, 55.0, None, None, t1)], GPS.stored_schema)
    tr = spark.createDataFrame([("c1", "d", t2, None, "CAM-1", None, t2)], TRAFFIC.stored_schema)
    w = spark.createDataFrame([("w1", "d", t1, None, 30.0, "Sunny", None, None, None, None, t1),
                               ("w2", "d", t1, None, 31.0, "Rainy", None, None, None, None, t1)],
                              WEATHER.stored_schema)
    e = spark.createDataFrame([("e1", "d", "i1", t1, None, "Fire", "Active", None, t1),
                               ("e2", "d", "i2", t1, None, "Fire", "Active", None, t1)],
                              EMERGENCY.stored_schema)
    got = {r.id: r for r in ticks.tick_rows(v, g, tr, w, e).collect()}
    assert set(got) == {"v1", "v2", "v4"}          # NULL time is not a tick
    for vid in ("v1", "v2"):                          # both rows of a shared tick stay
        r = got[vid]
        assert (r.gps_speed, r.weather_condition, r.temperature, r.incidents) == (
            59.0, "Rainy", 31.0, 2)                   # largest id per feed wins
    assert (got["v4"].camera_id, got["v4"].gps_speed, got["v4"].incidents) == ("CAM-1", None, 0)


def test_until_arrival_directions(spark):
    start = datetime(2026, 3, 2)
    # Made-up journeys: 1 heads south, 2 heads north, 3 has no destination.
    j = spark.createDataFrame([(1, "d", start, 13.0, 100.0, 12.9, 100.0),
                               (2, "d", start, 10.0, 100.0, 10.2, 100.0),
                               (3, "d", start, 10.0, 100.0, None, 100.0)], JOURNEY_SCHEMA)
    s = spark.createDataFrame([
        (1, "d", 1, 30, -50_000, 0), (1, "d", 2, 30, -60_000, 0), (1, "d", 3, 30, 20_000, 0),
        (2, "d", 1, 30, 100_000, 0), (2, "d", 2, 30, 100_000, 0), (2, "d", 2, 30, 100_000, 0),
        (2, "d", 3, 30, 1, 0),
        (3, "d", 1, 30, 5, 0), (3, "d", 2, None, 5, 0),
        (4, "x", 1, 30, 5, 0)], STEP_SCHEMA)
    track = jops.rebuild(s, j)
    kept = sorted((r.journey_id, r.seq) for r in jops.until_arrival(track).collect())
    # journey 1 reaches 12.89 at seq 2 and is cut there even though seq 3 goes back north;
    # journey 2 reaches 10.2 exactly at seq 2 (repeated row counted once);
    # journey 3 never arrives; journey 4 has no journeys row
    assert kept == [(1, 1), (2, 1), (3, 1), (3, 2)]
    times = {(r.journey_id, r.seq): r.timestamp for r in track.collect()}
    assert times[(3, 2)] == datetime(2026, 3, 2, 0, 0, 30)   # a NULL gap adds nothing
