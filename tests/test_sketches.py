import os

import pytest

from urbanflow.operators import sketches as ops
from urbanflow.plans import sketches as s

from support import data_root, duck


@pytest.fixture(params=["sf0.01", "odd"])
def root(request):
    return os.path.join(data_root(), request.param)


def test_distinct_devices_within_error(spark, root):
    got = {r.feed: r.approx_devices for r in s.approx_distinct_devices(spark, root).collect()}
    con = duck(root)
    for feed, est in got.items():
        exact = con.execute(f"SELECT count(DISTINCT device_id) FROM {feed}").fetchone()[0]
        assert abs(est - exact) <= 0.05 * exact


def test_distinct_cameras_within_error(spark, root):
    est = s.approx_distinct_cameras(spark, root).collect()[0].approx_cameras
    exact = duck(root).execute("SELECT count(DISTINCT camera_id) FROM traffic_data").fetchone()[0]
    assert abs(est - exact) <= 0.05 * exact


def test_speed_quantiles_rank_error(spark, root):
    speeds = [r[0] for r in duck(root).execute(
        "SELECT speed FROM vehicle_data WHERE speed IS NOT NULL AND NOT isnan(speed)").fetchall()]
    n = len(speeds)
    for row in s.approx_speed_quantiles(spark, root).collect():
        assert row.speed in speeds
        lo = sum(1 for x in speeds if x < row.speed)
        hi = sum(1 for x in speeds if x <= row.speed)
        target = row.probability * n
        assert any(abs(r - target) <= 0.01 * n for r in range(lo, hi + 1))


def test_top_devices_laws(spark, root):
    con = duck(root)
    counts = dict(con.execute("SELECT device_id, count(*) FROM vehicle_data "
                              "WHERE device_id IS NOT NULL GROUP BY 1").fetchall())
    n = sum(counts.values())
    got = {r.device_id: r.est_readings for r in s.approx_top_devices(spark, root).collect()}
    assert len(got) <= 10
    for d, est in got.items():
        assert abs(est - counts[d]) <= 0.005 * n
    for d, c in counts.items():
        if c > 0.05 * n:
            assert d in got
    eleventh = sorted(counts.values(), reverse=True)[10]
    for d in got:
        assert counts[d] >= eleventh - 0.01 * n


def test_small_summary_error_bound(spark):
    # Made-up skewed column: one value holds a third of the rows.
    rows = [("hot",)] * 3000 + [(f"v{i % 700}",) for i in range(6000)]
    df = spark.createDataFrame(rows, "d string").repartition(4)
    k = 20
    got = {r.d: r.est_count for r in ops.heavy_hitters(df, "d", top=5, k=k).collect()}
    n = len(rows)
    assert "hot" in got
    assert 3000 - n / (k + 1) * 4 <= got["hot"] <= 3000
