"""Restarting the ingest on its checkpoint stores every accepted record once."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from support import data_root

from urbanflow.sources.bus import capture_stream
from urbanflow.sources.tables import read_messages
from urbanflow.streaming import ingest as si

from urbanflow.session import local_path, shared_dir



class Crash(Exception):
    """Raised by the test hook to stop a run after a batch is written."""


def _ids(spark, targets):
    parts = [si.appended_rows(spark, t).select(F.lit(t.feed.name).alias("feed"), "id")
             for t in targets]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return sorted((r.feed, r.id) for r in out.collect())


def test_restart_and_replay_equal_one_run(spark):
    root = os.path.join(data_root(), "sf0.001")
    work = tempfile.mkdtemp(prefix="restart-", dir=local_path(shared_dir(spark)))
    msgs = spark.read.parquet(os.path.join(root, "feed_messages.parquet"))
    cut = F.col("timestamp") < F.lit("2026-03-16 00:00:00").cast("timestamp_ntz")
    msgs.where(cut).write.parquet(f"{work}/capture/arrival=1")
    glob = f"{work}/capture/*"

    targets = si.targets_for(root, f"{work}/out")
    si.run_feeds(spark, lambda topic: capture_stream(spark, glob), targets)   # first arrival, clean stop

    msgs.where(~cut).write.parquet(f"{work}/capture/arrival=2")

    def crash(feed, batch_id):
        raise Crash(f"{feed} {batch_id}")

    with pytest.raises(Exception):
        si.run_feeds(spark, lambda topic: capture_stream(spark, glob), targets, after_write=crash)
    si.run_feeds(spark, lambda topic: capture_stream(spark, glob), targets)   # restart, replays

    once = si.targets_for(root, f"{work}/once")
    si.run_feeds(spark, lambda topic: capture_stream(spark, os.path.join(root, "feed_messages.parquet")),
                 once)
    got, want = _ids(spark, targets), _ids(spark, once)
    assert len(got) == len(set(got))
    assert got == want


def test_a_written_batch_is_not_read_again(spark, small_root, tmp_path):
    (target,) = si.targets_for(small_root, str(tmp_path), ["gps_data"])
    batch = read_messages(spark, small_root)
    replayed = []
    si.batch_writer(target)(batch, 0)
    before = sorted(r.id for r in si.appended_rows(spark, target).collect())
    gone = batch.withColumn("value", F.raise_error(F.lit("read again")).cast("binary"))
    si.batch_writer(target, after_write=replayed.append)(gone, 0)
    assert before and replayed == [0]
    assert sorted(r.id for r in si.appended_rows(spark, target).collect()) == before
    with pytest.raises(Exception):  # to fail on a rejected record takes a look at them
        si.batch_writer(target, on_violation="fail")(batch, 0)
