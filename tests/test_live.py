"""Streaming views equal their batch results, in one batch or split over several."""

import os
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from urbanflow.plans import incidents, journeys, live as live_plans
from urbanflow.streaming import arrival, live

from urbanflow.session import local_path, shared_dir

from support import assert_same_rows, data_root, duck_frame

TABLES = ["vehicle_data", "gps_data", "traffic_data", "weather_data", "emergency_data",
          "journeys", "journey_steps"]


@pytest.fixture(scope="module")
def split_root(spark):
    """The odd tables rewritten as four files each, rows in random order.

    Read with one file per trigger, later batches bring rows older than
    earlier ones, which is the late-data case.
    """
    src = os.path.join(data_root(), "odd")
    dst = tempfile.mkdtemp(prefix="split-", dir=local_path(shared_dir(spark)))
    for t in TABLES:
        df = spark.read.parquet(os.path.join(src, f"{t}.parquet"))
        if t == "journeys":
            df.coalesce(1).write.parquet(os.path.join(dst, f"{t}.parquet"))
        elif t == "journey_steps":
            # Steps of a journey arrive in seq order: one file per seq range,
            # written one after another so the stream takes them in that order.
            for lo, hi in [(0, 20), (20, 40), (40, 70), (70, 10**9)]:
                part = df.where((F.col("seq") >= lo) & (F.col("seq") < hi)).coalesce(1)
                part.write.mode("append").parquet(os.path.join(dst, f"{t}.parquet"))
                time.sleep(1.1)
        else:
            df.repartition(4, F.rand(7)).write.parquet(os.path.join(dst, f"{t}.parquet"))
    return src, dst


def _out(spark):
    return tempfile.mkdtemp(prefix="live-", dir=local_path(shared_dir(spark)))


@pytest.mark.parametrize("files", [None, 1])
def test_live_counts(spark, split_root, files):
    src, dst = split_root
    got = live.live_counts(spark, dst, _out(spark), max_files=files)
    assert_same_rows(got, duck_frame(src, live_plans.LIVE_COUNTS_SQL))


@pytest.mark.parametrize("files", [None, 1])
def test_live_latest(spark, split_root, files):
    src, dst = split_root
    got = live.live_latest(spark, dst, _out(spark), max_files=files)
    assert_same_rows(got, duck_frame(src, live_plans.LIVE_LATEST_SQL))


@pytest.mark.parametrize("files", [None, 1])
def test_hourly_volumes(spark, split_root, files):
    src, dst = split_root
    got = live.hourly_volumes(spark, dst, _out(spark), max_files=files)
    assert_same_rows(got, duck_frame(src, live_plans.STREAM_HOURLY_FEED_VOLUMES_SQL))


@pytest.mark.parametrize("files", [None, 1])
def test_device_latest(spark, split_root, files):
    src, dst = split_root
    got = live.device_latest(spark, dst, _out(spark), max_files=files)
    assert_same_rows(got, duck_frame(src, live_plans.STREAM_DEVICE_LATEST_SQL))


@pytest.mark.parametrize("files", [None, 1])
def test_incident_status(spark, split_root, files):
    src, dst = split_root
    got = live.incident_status(spark, dst, _out(spark), max_files=files)
    assert_same_rows(got, duck_frame(src, incidents.INCIDENT_LATEST_STATUS_SQL))


@pytest.mark.parametrize("files", [None, 1])
def test_until_arrival_stream(spark, split_root, files):
    src, dst = split_root
    got = arrival.stream_until_arrival(spark, dst, _out(spark), max_files=files)
    assert_same_rows(got, duck_frame(src, journeys.UNTIL_ARRIVAL_SQL))


def test_replayed_batch_changes_nothing(spark, split_root):
    src, dst = split_root
    out = _out(spark)
    first = live.incident_status(spark, dst, out, max_files=1)
    want = sorted(map(tuple, first.collect()))
    # Forget the last commit: the next run replays that batch.
    commits = os.path.join(out, "checkpoint", "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    os.remove(os.path.join(commits, str(last)))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)
    again = live.incident_status(spark, dst, out, max_files=1)
    assert sorted(map(tuple, again.collect())) == want


def test_compaction_keeps_the_table(spark, split_root):
    from urbanflow.operators import incidents as inc
    from urbanflow.streaming import state
    src, dst = split_root
    out = _out(spark)
    before = live.incident_status(spark, dst, out, max_files=1)
    want = sorted(map(tuple, before.collect()))
    path = f"{out}/table"
    upto = state.compact(spark, path, live.INCIDENT_SCHEMA, inc.merge_rows, f"{out}/checkpoint")
    assert upto is not None
    after = state.read_merged(spark, path, live.INCIDENT_SCHEMA, inc.merge_rows)
    assert sorted(map(tuple, inc.summarize(after).collect())) == want


def test_live_counts_keep_running(spark, tmp_path):
    """Run continuously: a file landing while the query runs is counted at the next trigger."""
    src = os.path.join(data_root(), "odd")
    root = str(tmp_path / "tables")
    for t in ["vehicle_data", "gps_data", "traffic_data", "weather_data", "emergency_data"]:
        df = spark.read.parquet(os.path.join(src, f"{t}.parquet"))
        df.limit(100).coalesce(1).write.parquet(os.path.join(root, f"{t}.parquet"))
    out = str(tmp_path / "out")
    live.live_counts(spark, root, out, available_now=False, processing_time="1 second")
    q = [s for s in spark.streams.active if s.name == "live_counts"][0]
    try:
        q.processAllAvailable()
        extra = spark.read.parquet(os.path.join(src, "vehicle_data.parquet")).limit(50)
        extra.coalesce(1).write.mode("append").parquet(os.path.join(root, "vehicle_data.parquet"))
        deadline = time.time() + 60
        while time.time() < deadline:
            q.processAllAvailable()
            from urbanflow.streaming import state
            snap = state.latest_version(spark, f"{out}/snapshots", live.COUNT_SCHEMA)
            got = {r.grp: r["count"] for r in snap.where("view = 'feed'").collect()}
            if got.get("vehicle_data") == 150:
                break
            time.sleep(1)
        assert got["vehicle_data"] == 150 and got["gps_data"] == 100
    finally:
        q.stop()


def test_live_counts_resume_without_double_counting(spark, tmp_path):
    src = os.path.join(data_root(), "odd")
    root = str(tmp_path / "tables")
    for t in ["vehicle_data", "gps_data", "traffic_data", "weather_data", "emergency_data"]:
        df = spark.read.parquet(os.path.join(src, f"{t}.parquet"))
        df.limit(200).coalesce(1).write.parquet(os.path.join(root, f"{t}.parquet"))
    out = str(tmp_path / "out")
    first = {(r.view, r.grp): r["count"] for r in live.live_counts(spark, root, out).collect()}
    again = {(r.view, r.grp): r["count"] for r in live.live_counts(spark, root, out).collect()}
    assert again == first
    extra = spark.read.parquet(os.path.join(src, "weather_data.parquet")).limit(40)
    extra.coalesce(1).write.mode("append").parquet(os.path.join(root, "weather_data.parquet"))
    later = {(r.view, r.grp): r["count"] for r in live.live_counts(spark, root, out).collect()}
    assert later[("feed", "weather_data")] == first[("feed", "weather_data")] + 40
    assert sum(c for (v, _), c in later.items() if v == "weather_condition") == (
        later[("feed", "weather_data")])


def test_hourly_volumes_and_refresh_resume(spark, tmp_path):
    from urbanflow.streaming import refresh
    src = os.path.join(data_root(), "odd")
    root = str(tmp_path / "tables")
    for t in ["vehicle_data", "gps_data", "traffic_data", "weather_data", "emergency_data"]:
        df = spark.read.parquet(os.path.join(src, f"{t}.parquet"))
        df.limit(150).coalesce(1).write.parquet(os.path.join(root, f"{t}.parquet"))
    vol_out, dash_out = str(tmp_path / "vol"), str(tmp_path / "dash")

    def total_rows():
        return sum(r.rows for r in live.hourly_volumes(spark, root, vol_out).where(
            "feed = 'gps_data'").collect())

    def gps_count():
        figs = refresh.refresh(spark, root, dash_out)
        return [int(r.value) for r in figs.where("figure = 'count' AND label = 'gps_data'")
                .collect()][0]

    before_rows, before_count = total_rows(), gps_count()
    assert (total_rows(), gps_count()) == (before_rows, before_count)
    extra = spark.read.parquet(os.path.join(src, "gps_data.parquet")).where(
        "timestamp IS NOT NULL").limit(30)
    extra.coalesce(1).write.mode("append").parquet(os.path.join(root, "gps_data.parquet"))
    assert total_rows() == before_rows + 30
    assert gps_count() == before_count + 30
