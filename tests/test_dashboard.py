import os

import pytest

from urbanflow.plans import dashboard as d

from support import assert_same_rows, data_root, duck_frame

CASES = [
    (d.vehicle_count, d.VEHICLE_COUNT_SQL),
    (d.gps_count, d.GPS_COUNT_SQL),
    (d.traffic_count, d.TRAFFIC_COUNT_SQL),
    (d.weather_count, d.WEATHER_COUNT_SQL),
    (d.emergency_count, d.EMERGENCY_COUNT_SQL),
    (d.feed_counts, d.FEED_COUNTS_SQL),
    (d.weather_condition_counts, d.WEATHER_CONDITION_COUNTS_SQL),
    (d.weather_condition_shares, d.WEATHER_CONDITION_SHARES_SQL),
    (d.incident_type_counts, d.INCIDENT_TYPE_COUNTS_SQL),
    (d.speed_timeline, d.SPEED_TIMELINE_SQL),
    (d.temperature_timeline, d.TEMPERATURE_TIMELINE_SQL),
    (d.recent_vehicle_events, d.RECENT_VEHICLE_EVENTS_SQL),
    (d.speed_timeline_ascending, d.SPEED_TIMELINE_ASCENDING_SQL),
    (d.temperature_timeline_ascending, d.TEMPERATURE_TIMELINE_ASCENDING_SQL),
    (d.top_active_devices, d.TOP_ACTIVE_DEVICES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, folder, job, sql):
    root = os.path.join(data_root(), folder)
    assert_same_rows(job(spark, root), duck_frame(root, sql))


def test_newest_rows_use_take_ordered(spark, mid_root):
    plan = d.recent_vehicle_events(spark, mid_root)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan


def test_empty_tables_count_zero(spark, tmp_path):
    from urbanflow.sources.tables import create_feed_tables
    create_feed_tables(spark, str(tmp_path))
    assert d.vehicle_count(spark, str(tmp_path)).collect()[0].c == 0
    rows = {r.feed: r.c for r in d.feed_counts(spark, str(tmp_path)).collect()}
    assert rows == {f: 0 for f in ["vehicle_data", "gps_data", "traffic_data", "weather_data",
                                   "emergency_data"]}
    assert d.weather_condition_counts(spark, str(tmp_path)).count() == 0
    assert d.weather_condition_shares(spark, str(tmp_path)).count() == 0


def test_odd_rows(spark):
    # Made-up rows: NULL time ranks newest, ties go to the larger id, case variants are groups.
    from datetime import datetime
    from urbanflow.feeds import WEATHER
    from urbanflow.operators import dashboard as ops
    rows = [
        ("a", "d1", datetime(2026, 3, 2, 1), None, 20.0, "Sunny", None, None, None, None, datetime(2026, 3, 2)),
        ("b", "d1", None, None, 21.0, "sunny", None, None, None, None, datetime(2026, 3, 2)),
        ("c", "d2", datetime(2026, 3, 2, 1), None, float("nan"), None, None, None, None, None, datetime(2026, 3, 2)),
    ]
    df = spark.createDataFrame(rows, WEATHER.stored_schema)
    got = [r.temperature for r in ops.newest(df, 2, ["timestamp", "temperature"]).collect()]
    assert got[0] == 21.0 and got[1] != got[1]
    groups = {r.weather_condition: r["count"] for r in ops.group_counts(df, "weather_condition").collect()}
    assert groups == {"Sunny": 1, "sunny": 1, None: 1}
