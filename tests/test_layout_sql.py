import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from urbanflow.feeds import FEED_NAMES, VEHICLE
from urbanflow.operators.layout import between, read_time_layout
from urbanflow.plans import dashboard, layout
from urbanflow.streaming import refresh

from support import assert_same_rows, data_root, duck_frame


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_time_layout_rows_and_pruning(spark, folder, tmp_path):
    root = os.path.join(data_root(), folder)
    path = str(tmp_path / "vehicle")
    got = layout.time_layout(spark, root, out_path=path)
    assert_same_rows(got, duck_frame(root, layout.TIME_LAYOUT_SQL))
    start, end = datetime(2026, 3, 10, 6), datetime(2026, 3, 12, 18)
    orig = spark.read.parquet(os.path.join(root, "vehicle_data.parquet")).select(
        *[F.col(c).cast("timestamp") if c in ("timestamp", "processed_at") else F.col(c)
          for c in VEHICLE.stored_names])
    want = orig.where((F.col("timestamp") >= F.lit(start)) & (F.col("timestamp") < F.lit(end)))
    sel = between(read_time_layout(spark, path, VEHICLE.stored_schema), start, end)
    got_sel = sel.drop("event_date")
    assert got_sel.count() == want.count()
    assert got_sel.exceptAll(want).count() == 0 and want.exceptAll(got_sel).count() == 0
    plan = sel._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(event_date" in plan
    dates = {d.name for d in os.scandir(path) if d.is_dir()}
    assert "event_date=__HIVE_DEFAULT_PARTITION__" in dates or folder == "sf0.01"


def test_sql_over_feeds(spark):
    root = os.path.join(data_root(), "sf0.01")
    got = layout.sql_over_feeds(spark, root)
    assert_same_rows(got, duck_frame(root, layout.SQL_OVER_FEEDS_SQL))
    assert {os.path.basename(f) for f in got.inputFiles()} == {f"{f}.parquet" for f in FEED_NAMES}


@pytest.mark.parametrize("files", [None, 2])
def test_dashboard_refresh_figures(spark, files, tmp_path):
    root = os.path.join(data_root(), "odd")
    figs = refresh.refresh(spark, root, str(tmp_path / "dash"), max_files=files)
    counts = {r.label: int(r.value) for r in figs.where("figure = 'count'").collect()}
    want = {r.feed: r.c for r in dashboard.feed_counts(spark, root).collect()}
    assert counts == want
    speed = figs.where("figure = 'speed'").orderBy("position").select("timestamp", "value")
    exp = duck_frame(root, dashboard.SPEED_TIMELINE_SQL).rename(columns={"speed": "value"})
    assert_same_rows(speed, exp, ordered=True)
    recent = figs.where("figure = 'recent_vehicle'").orderBy("position").select(
        F.col("label").alias("device_id"), "timestamp", F.col("value").alias("speed"), "location")
    assert_same_rows(recent, duck_frame(root, dashboard.RECENT_VEHICLE_EVENTS_SQL), ordered=True)
    shares = figs.where("figure = 'weather_share'").agg(F.sum("value")).collect()[0][0]
    assert abs(shares - 1.0) < 1e-9


def test_command_line_lists_and_runs_jobs(capsys):
    from urbanflow.__main__ import jobs, main
    table = jobs()
    assert {"weather_condition_counts", "tick_join", "stream_all_feeds"} <= set(table)
    main(["weather_condition_counts", os.path.join(data_root(), "sf0.001"), "--show", "3"])
    assert "weather_condition" in capsys.readouterr().out
