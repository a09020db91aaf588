"""Feed tables that grow while they are read: the page, stored ids and the newest dates."""

import os
import uuid
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from support import assert_same_rows, data_root

from urbanflow.feeds import FEED_NAMES, FEEDS, VEHICLE
from urbanflow.operators import quality
from urbanflow.operators.layout import between, write_time_layout
from urbanflow.operators.quality import unique_key, with_ids
from urbanflow.plans import dashboard, loading
from urbanflow.sources.bus import capture_stream
from urbanflow.sources.tables import ID_FILTERS, create_feed_tables, read_feed, table_path
from urbanflow.streaming import ingest as si


def rows_scanned(df) -> int:
    """Rows that the scans of a query took from their files."""
    df.collect()

    def scanned(plan) -> int:
        name = plan.getClass().getSimpleName()
        if name == "AdaptiveSparkPlanExec":
            return scanned(plan.executedPlan())
        if name == "FileSourceScanExec":
            return plan.metrics().apply("numOutputRows").value()
        children = plan.children()
        return sum(scanned(children.apply(i)) for i in range(children.size()))

    return scanned(df._jdf.queryExecution().executedPlan())


def moved(df, column: str) -> int:
    """Shuffles of a query's plan that carry a column."""
    def count(node) -> int:
        name = node.getClass().getSimpleName()
        if name == "AdaptiveSparkPlanExec":
            return count(node.executedPlan())
        children = node.children()
        below = sum(count(children.apply(i)) for i in range(children.size()))
        return below + (name == "ShuffleExchangeExec" and f"{column}#" in node.output().toString())

    return count(df._jdf.queryExecution().executedPlan())


def by_panel(page, panel: str, columns: list[str], pos: bool = True):
    rows = page.where(F.col("panel") == panel)
    return (rows.orderBy("pos") if pos else rows).select(*columns)


def test_page_matches_the_reports_over_all_rows(spark, tmp_path):
    root, whole = os.path.join(data_root(), "odd"), str(tmp_path)
    page = loading.topic_to_dashboard(spark, root).cache()
    for t in loading.run_ingest(spark, root):
        read_feed(spark, root, t.feed).unionByName(si.appended_rows(spark, t)).write.parquet(
            table_path(whole, t.feed.name))
    for panel, job, columns in [
            ("speed", dashboard.speed_timeline, ["timestamp", "value"]),
            ("temperature", dashboard.temperature_timeline, ["timestamp", "value"]),
            ("recent", dashboard.recent_vehicle_events, ["label", "timestamp", "value", "location"])]:
        assert_same_rows(by_panel(page, panel, columns),
                         job(spark, whole).toDF(*columns).toPandas(), ordered=True)
    for panel, job in [("feed", dashboard.feed_counts),
                       ("weather_condition", dashboard.weather_condition_counts),
                       ("incident_type", dashboard.incident_type_counts)]:
        assert_same_rows(by_panel(page, panel, ["label", "count"], pos=False),
                         job(spark, whole).toDF("label", "count").toPandas())


def test_page_counts_each_row_once_while_the_ingest_goes_on(spark, tmp_path):
    root, capture = os.path.join(data_root(), "sf0.001"), str(tmp_path / "capture")
    messages = spark.read.parquet(table_path(root, "feed_messages"))
    (target,) = si.targets_for(root, str(tmp_path / "out"), ["weather_data"])

    def arrive(part: int) -> None:
        messages.where(F.col("offset") % 3 == part).write.parquet(f"{capture}/arrival={part}")

    def counts() -> tuple[int, int]:
        """(rows, distinct ids) of the table as it stands."""
        return tuple(si.whole_table(spark, target).agg(F.count("id"), F.countDistinct("id")).first())

    def crash(batch_id: int) -> None:
        raise RuntimeError("stopped for the test before the batch is committed")

    seen = [counts()]
    arrive(0)
    query = si.start_feed(capture_stream(spark, f"{capture}/*"), target, available_now=False,
                          processing_time="1 second")
    try:
        for part in (0, 1):
            query.processAllAvailable()
            seen.append(counts())
            if part == 0:
                arrive(1)
                seen.append(counts())
    finally:
        query.stop()
    arrive(2)
    for hook in (crash, None):  # the second run repeats the batch that the first has written
        again = si.start_feed(capture_stream(spark, f"{capture}/*"), target, after_write=hook)
        while again.isActive:
            again.awaitTermination(1) if hook is None else again.exception()
        seen.append(counts())
    (once,) = si.targets_for(root, str(tmp_path / "once"), ["weather_data"])
    si.run_feeds(spark, lambda topic: capture_stream(spark, table_path(root, "feed_messages")), [once])
    assert all(rows == ids for rows, ids in seen) and seen == sorted(seen)
    assert seen[-1] == seen[-2] == tuple(
        si.whole_table(spark, once).agg(F.count("id"), F.countDistinct("id")).first())


def test_stored_ids_are_found_by_reading_a_part_of_the_table(spark, tmp_path):
    path = str(tmp_path / "ids")
    stored = spark.range(400_000).select(F.sha2(F.col("id").cast("string"), 256).alias("id"))
    odd = ["it's", "a\\'b", "${spark.app.name}", "\\u0041", "", " x ", "日本", "line\nbreak"]
    stored.unionByName(spark.createDataFrame([(x,) for x in odd], "id string")).repartition(
        8).write.options(**ID_FILTERS).parquet(path)
    table = spark.read.parquet(path)
    new = spark.createDataFrame([(uuid.uuid4().hex,) for _ in range(3000)], "id string")
    assert rows_scanned(with_ids(table, new)) < 100_000
    known = table.where("id < '001'").unionByName(spark.createDataFrame(
        [(x,) for x in [*odd, "A", "its"]], "id string")).distinct()
    found = {r.id for r in with_ids(table, known.unionByName(new)).collect()}
    assert found == {r.id for r in table.join(known, "id", "left_semi").collect()}
    assert set(odd) <= found and "A" not in found


def test_stored_ids_are_looked_up_once(spark, tmp_path):
    path = str(tmp_path / "stored")
    spark.createDataFrame([("old",)], "id string").write.parquet(path)
    rows = spark.createDataFrame(
        [("old", 0, 1), ("old", 0, 2), ("new", 1, 3), ("new", 0, 9), (None, 0, 4)],
        "id string, partition int, offset long")
    flagged = unique_key(rows, F.col("id").isNotNull(), spark.read.parquet(path),
                         ["partition", "offset"])
    assert {(r.offset, r._stored, r._repeated) for r in flagged.collect()} == {
        (1, True, False), (2, True, False), (3, False, True), (9, False, False),
        (4, False, False)}
    assert flagged._jdf.queryExecution().optimizedPlan().toString().count("Relation [") == 1


@pytest.mark.parametrize("limit, shuffles", [(100, 0), (2, 1)])
def test_rows_are_joined_to_what_is_known_of_their_keys_once(spark, monkeypatch, limit, shuffles):
    monkeypatch.setattr(quality, "NAMED_IDS_LIMIT", limit)
    rows = spark.createDataFrame(
        [("old", 0, 1, "a"), ("old", None, 2, "b"), ("new", 1, 3, "c"), ("new", 0, 9, "d"),
         (None, 0, 4, "e"), ("", 0, 5, None), ("", 0, 6, "g"), ("late", 0, 7, "h"),
         ("bare", None, 8, "i"), ("bare", 0, 10, "j")],
        "id string, partition int, offset long, text string")
    old, late = (spark.createDataFrame([(x,), (x,)], "id string") for x in ("old", "late"))
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")
    try:
        flagged = unique_key(rows, F.col("id").isNotNull(), old, ["partition", "offset"],
                             earlier_keys=late)
        assert moved(flagged, "text") == shuffles
        got = {r.offset: (r._stored, r._repeated) for r in flagged.collect()}
    finally:
        spark.conf.set(threshold, before)
    assert flagged.columns == [*rows.columns, "_stored", "_repeated"]
    stored, repeated, accepted = (True, False), (False, True), (False, False)
    assert got == {1: stored, 2: stored, 3: repeated, 9: accepted, 4: accepted, 5: accepted,
                   6: repeated, 7: repeated, 8: repeated, 10: repeated}


def test_lookback_finds_what_a_scan_finds_in_any_batches(spark, tmp_path):
    root = os.path.join(data_root(), "odd")
    got = loading.ingest_stored_lookback(spark, root)
    assert got.count() == got.distinct().count()
    targets = loading.run_ingest(spark, root)
    want = {(t.feed.name, r.id) for t in targets for r in si.appended_rows(spark, t).collect()}
    assert {tuple(r) for r in got.collect()} == want
    messages, capture = spark.read.parquet(table_path(root, "feed_messages")), str(tmp_path / "c")
    target = si.index_ids(spark, si.targets_for(root, str(tmp_path / "out"), ["gps_data"])[0])
    for part in range(3):  # by offset, as records arrive
        messages.where(F.floor(F.col("offset") / 40) == part).write.parquet(f"{capture}/p={part}")
    messages.where(F.floor(F.col("offset") / 40) > 2).write.parquet(f"{capture}/p=3")
    si.run_feeds(spark, lambda topic: capture_stream(spark, f"{capture}/*", 1), [target])
    ids = [r.id for r in si.appended_rows(spark, target).collect()]
    assert sorted(ids) == sorted(i for feed, i in want if feed == "gps_data")


def test_timelines_read_only_the_dates_that_hold_the_newest_rows(spark, tmp_path):
    root, laid_out = os.path.join(data_root(), "odd"), str(tmp_path)
    rows = read_feed(spark, root, "vehicle_data")
    write_time_layout(rows, table_path(laid_out, "vehicle_data"))
    for job in (dashboard.speed_timeline, dashboard.recent_vehicle_events,
                dashboard.speed_timeline_ascending):
        got = job(spark, laid_out)
        assert_same_rows(got, job(spark, root).toPandas(), ordered=True)
        assert rows_scanned(got) < rows.count() / 2
    assert got.where("timestamp IS NULL").count() > 0


def test_the_page_looks_for_the_newest_rows_of_a_feed_once(spark, tmp_path):
    root, tables = os.path.join(data_root(), "odd"), {}
    for feed in FEED_NAMES:
        write_time_layout(read_feed(spark, root, feed), table_path(str(tmp_path), feed))
        tables[feed] = spark.read.parquet(table_path(str(tmp_path), feed))
    plan = dashboard.page(tables)._jdf.queryExecution().optimizedPlan().toString()
    # Each table is counted; then come two breakdowns, and the newest rows of two feeds.
    assert plan.count("Relation [") == len(FEED_NAMES) + 2 + 2


def test_time_filters_take_zones_into_account(spark, tmp_path):
    rows = spark.createDataFrame([("a", datetime(2026, 3, 9, 20, tzinfo=timezone.utc))],
                                 "id string, timestamp timestamp")
    write_time_layout(rows, str(tmp_path / "t"))
    tokyo = timezone(timedelta(hours=9))
    table = spark.read.parquet(str(tmp_path / "t"))
    assert between(table, datetime(2026, 3, 10, 1, tzinfo=tokyo), None).count() == 1
    assert between(table, None, datetime(2026, 3, 10, 6, tzinfo=tokyo)).count() == 1
    assert between(table, datetime(2026, 3, 10, 6, tzinfo=tokyo), None).count() == 0


def test_a_missing_table_is_an_error(spark, tmp_path):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        read_feed(spark, str(tmp_path), VEHICLE)
    assert create_feed_tables(spark, str(tmp_path)) and set(FEEDS) == set(FEED_NAMES)
    assert read_feed(spark, str(tmp_path), VEHICLE).count() == 0
