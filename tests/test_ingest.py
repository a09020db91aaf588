"""Ingest rules checked against a row-by-row Python version of the same rules."""

import json
import os

import pyarrow.parquet as pq
import pytest

from support import data_root

from urbanflow.feeds import FEEDS
from urbanflow.plans import loading
from urbanflow.streaming import ingest as si



def _text(v):
    if v is None or isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"))


def brute_force(root: str, feed: str):
    """(reason per record key, accepted ids) computed one record at a time."""
    spec = FEEDS[feed]
    msgs = pq.read_table(os.path.join(root, "feed_messages.parquet")).to_pylist()
    stored = set(pq.read_table(os.path.join(root, f"{feed}.parquet"), columns=["id"])
                 .column("id").to_pylist())
    records = {}
    for m in msgs:
        if m["topic"] == feed:
            records[(m["topic"], m["partition"], m["offset"])] = m["value"]
    reasons, live = {}, {}
    for key, value in records.items():
        text = value.decode("utf-8", errors="replace") if value is not None else None
        try:
            obj = json.loads(text) if text and text.strip() else None
        except ValueError:
            obj = None
        obj = obj if isinstance(obj, dict) else {}
        rid = _text(obj.get("id"))
        if rid is None:
            reasons[key] = "null_id"
            continue
        too_long = False
        for c in spec.bounded_text:
            v = _text(obj.get(c.name))
            if v is not None and len(v.rstrip(" ")) > c.max_chars:
                too_long = True
        if too_long:
            reasons[key] = "too_long"
        elif rid in stored:
            reasons[key] = "stored_id"
        else:
            live.setdefault(rid, []).append(key)
    accepted = set()
    for rid, keys in live.items():
        keys.sort(key=lambda k: (k[1], k[2]))
        accepted.add(rid)
        for k in keys[1:]:
            reasons[k] = "repeated_id"
    return reasons, accepted


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def ingested(request, spark):
    root = os.path.join(data_root(), request.param)
    targets = loading.run_ingest(spark, root)
    return root, {t.feed.name: t for t in targets}


@pytest.mark.parametrize("feed", list(FEEDS))
def test_rules_match_brute_force(spark, ingested, feed):
    root, targets = ingested
    reasons, accepted = brute_force(root, feed)
    t = targets[feed]
    got_rej = {(r.topic, r.partition, r.offset): r.reason
               for r in si.rejected_records(spark, t).collect()}
    got_ids = [r.id for r in si.appended_rows(spark, t).select("id").collect()]
    assert got_rej == reasons
    assert sorted(got_ids) == sorted(accepted)


def test_every_record_once(spark, ingested):
    root, targets = ingested
    report = {r.feed: r for r in si.outcome_report(spark, list(targets.values())).collect()}
    for feed, r in report.items():
        total = (r.accepted + r.rejected_null_id + r.rejected_too_long + r.rejected_stored_id
                 + r.rejected_repeated_id)
        assert total == r.records


def test_accepted_rows_fit_the_store(spark, ingested):
    _, targets = ingested
    for feed, t in targets.items():
        rows = si.appended_rows(spark, t)
        assert rows.where("id IS NULL OR processed_at IS NULL").count() == 0
        assert rows.groupBy("id").count().where("count > 1").count() == 0
        for c in t.feed.bounded_text:
            assert rows.where(f"length({c.name}) > {c.max_chars}").count() == 0


def test_field_errors_listed(spark, ingested):
    _, targets = ingested
    report = si.field_error_report(spark, list(targets.values()))
    led = {t: si.ledger_rows(spark, targets[t]) for t in targets}
    for r in report.collect():
        assert r.field in FEEDS[r.feed].field_names
        assert r.records <= led[r.feed].where("typed_error").count()
    for t in targets:
        # a nulled field always comes with a type error; a type error need not
        # null a field (arrays, truncated or non-object values have none)
        assert led[t].where("size(nulled_fields) > 0 AND NOT typed_error").count() == 0


def test_fail_on_violation_stops_before_writing(spark, tmp_path):
    root = os.path.join(data_root(), "sf0.001")
    from urbanflow.sources.bus import capture_stream
    targets = si.targets_for(root, str(tmp_path / "out"), ["vehicle_data"])
    with pytest.raises(Exception):
        si.run_feeds(spark, lambda topic: capture_stream(
            spark, os.path.join(root, "feed_messages.parquet")), targets, on_violation="fail")
    assert si.appended_rows(spark, targets[0]).count() == 0


def test_feeds_keep_running_and_load_new_arrivals(spark, tmp_path):
    import time
    from pyspark.sql import functions as F
    from urbanflow.sources.bus import capture_stream
    root = os.path.join(data_root(), "sf0.001")
    msgs = spark.read.parquet(os.path.join(root, "feed_messages.parquet"))
    cut = F.col("timestamp") < F.lit("2026-03-16 00:00:00").cast("timestamp_ntz")
    cap = str(tmp_path / "capture")
    msgs.where(cut).write.parquet(f"{cap}/arrival=1")
    targets = si.targets_for(root, str(tmp_path / "out"), ["weather_data"])
    (q,) = si.start_feeds(lambda topic: capture_stream(spark, f"{cap}/*"), targets,
                          available_now=False, processing_time="1 second")
    try:
        q.processAllAvailable()
        first = si.ledger_rows(spark, targets[0]).count()
        msgs.where(~cut).write.parquet(f"{cap}/arrival=2")
        deadline = time.time() + 60
        while time.time() < deadline:
            q.processAllAvailable()
            total = si.ledger_rows(spark, targets[0]).count()
            if total > first:
                break
            time.sleep(1)
    finally:
        q.stop()
    want = msgs.where("topic = 'weather_data'").select("partition", "offset").distinct().count()
    assert first < want and si.ledger_rows(spark, targets[0]).count() == want
