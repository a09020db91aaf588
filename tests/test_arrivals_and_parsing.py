"""Late files, late steps, new journeys, published records and strict parsing.

All records here are made up for the tests.
"""

import os
import threading
import time

import pandas as pd
import pytest
from pyspark.sql import functions as F

from urbanflow.feeds import FEEDS, JOURNEY_SCHEMA, MESSAGE_SCHEMA, STEP_SCHEMA
from urbanflow.functions.payload import parse_payload
from urbanflow.functions.timefmt import instant
from urbanflow.operators.quality import stamp_processed_at
from urbanflow.sources.bus import capture_stream, publish
from urbanflow.sources.tables import create_feed_tables
from urbanflow.streaming import ingest
from urbanflow.streaming.arrival import _cut, stream_until_arrival


def parsed(spark, text):
    rows = spark.createDataFrame([(text.encode(),)], "value binary")
    return parse_payload(rows, FEEDS["weather_data"]).first()


@pytest.mark.parametrize("text", ['{"id":"a"} junk', '{"id":"a"} {"id":"b"}', '[{"id":"a"}]',
                                  '{"id":"a"}, {"id":"b"}', '{"id":"a"', "null", '{"id":"a"}]',
                                  '{"id":"a"}] [', "{'id':'a'}", '{"id":"a"},0] [', '{"id":"a"},'])
def test_anything_but_one_object_is_malformed(spark, text):
    row = parsed(spark, text)
    assert row.malformed and row.id is None


@pytest.mark.parametrize("value, temperature, malformed", [
    ("21.5", 21.5, False), ("NaN", "nan", False), ('"NaN"', None, True),
    ('"Infinity"', None, True), ('"21.5"', None, True), ("null", None, False)])
def test_only_bare_numbers_are_numbers(spark, value, temperature, malformed):
    row = parsed(spark, f'{{"id":"a","temperature":{value}}}')
    got = "nan" if row.temperature is not None and row.temperature != row.temperature \
        else row.temperature
    assert (got, row.malformed, row.id) == (temperature, malformed, "a")


@pytest.mark.parametrize("before", ['{"temperature":"x","timestamp":"soon"}', '"\\"temperature\\":\\""'])
def test_other_fields_do_not_change_a_value(spark, before):
    text = f'{{"id":"a","other":{before},"temperature":NaN,"timestamp":1772409600}}'
    row = parsed(spark, text)
    assert row.temperature != row.temperature and row.timestamp is not None and not row.malformed


@pytest.mark.parametrize("value, text", [
    ("12.50", "12.50"), ('"12.50"', "12.50"), ("-0", "-0"), ("1e400", "1e400"), ("7", "7"),
    ("NaN", "NaN"), ('"NaN"', "NaN"),
    ("1.0E+2", "1.0E+2"), ('"S1.5"', "S1.5"), ('"N1.5"', "N1.5"), ("true", "true"),
    ('{"a":"b"}', '{"a":"b"}'), ('"\\u0031.5"', "1.5"), ("null", None)])
def test_values_in_text_fields_keep_their_text(spark, value, text):
    row = parsed(spark, f'{{"id":"a","location":{value}, "weather_condition" : "say \\"1.50\\""}}')
    assert (row.location, row.weather_condition, row.malformed) == (text, 'say "1.50"', False)


@pytest.mark.parametrize("value, micros", [
    ('"2026-03-02T00:00:00.5"', 1772409600500000), ("1772409600.5", 1772409600500000),
    ('"2026-03-02T02:00:00+02:00"', 1772409600000000), ("1772409600", 1772409600000000),
    ('"12:30:00"', None), ('"soon"', None)])
def test_times_have_a_date_or_are_seconds(spark, value, micros):
    rows = spark.createDataFrame([(f'{{"id":"a","timestamp":{value}}}'.encode(),)], "value binary")
    row = parse_payload(rows, FEEDS["weather_data"]).select(
        F.unix_micros("timestamp").alias("at"), "malformed").first()
    assert (row["at"], row.malformed) == (micros, micros is None)


def test_instants_without_a_zone_are_utc(spark, monkeypatch):
    from datetime import datetime
    monkeypatch.setenv("TZ", "Asia/Tokyo")
    time.tzset()
    try:
        at = datetime(2026, 3, 2)
        row = stamp_processed_at(spark.range(1), at).select(
            F.unix_seconds("processed_at"), F.unix_seconds(instant(at))).first()
    finally:
        monkeypatch.undo()
        time.tzset()
    assert tuple(row) == (1772409600, 1772409600)


def test_published_records_are_distinct_and_parse_whole(spark, tmp_path):
    spec, capture = FEEDS["weather_data"], str(tmp_path / "capture")
    rows = spark.range(20).select(F.col("id").cast("string").alias("id"), *(
        F.lit(None).cast(c.dtype).alias(c.name) for c in spec.columns if c.name != "id"))
    for _ in range(2):
        publish(rows.repartition(3), spec, capture_path=capture)
    records = spark.read.schema(MESSAGE_SCHEMA).parquet(capture)
    assert records.select("topic", "partition", "offset").distinct().count() == 40
    assert parse_payload(records, spec).where("NOT malformed").count() == 40


def test_late_steps_and_new_journeys_are_emitted(spark, tmp_path):
    root, out = str(tmp_path / "tables"), str(tmp_path / "out")

    def add(journeys, steps):
        for name, rows, schema in (("journeys", journeys, JOURNEY_SCHEMA),
                                   ("journey_steps", steps, STEP_SCHEMA)):
            full = [tuple(r.get(f) for f in schema.names) for r in rows]
            spark.createDataFrame(full, schema).coalesce(1).write.mode("append").parquet(
                f"{root}/{name}.parquet")
        return {(r.journey_id, r.seq): r.latitude for r in
                stream_until_arrival(spark, root, out).collect()}

    def step(journey, seq):
        return {"journey_id": journey, "seq": seq, "dlat_e6": 1_000_000, "dlon_e6": 0}

    def journey(number, dest=None):
        return {"journey_id": number, "origin_lat": 0.0, "origin_lon": 0.0, "dest_lat": dest}

    assert add([journey(1)], [step(1, 1), step(1, 3), step(2, 1)]) == {(1, 1): 1.0, (1, 3): 2.0}
    got = add([journey(2, 2.5)], [step(1, 2), step(1, 4), step(2, 2), step(2, 3)])
    assert set(got) == {(1, 1), (1, 2), (1, 3), (1, 4), (2, 1), (2, 2)}
    assert (got[1, 2], got[1, 4], got[2, 2]) == (2.0, 4.0, 2.0)


def test_a_journey_ends_for_good_with_its_first_arrived_step():
    """Batches of made-up steps of one journey, heading from 0 to 2.5 degrees north."""
    class State:
        exists, get = False, None

        def update(self, value):
            self.exists, self.get = True, value

    def batch(*steps, journey=False):
        rows = [{"seq": None, "origin_lat": 0.0, "origin_lon": 0.0, "dest_lat": 2.5}] * journey
        rows += [{"seq": s, "dlat_e6": 1_000_000, "dlon_e6": 0} for s in steps]
        frame = pd.DataFrame(rows, columns=["seq", "dlat_e6", "dlon_e6", "origin_lat", "origin_lon",
                                            "dest_lat"])
        return [seq for out in _cut((1,), iter([frame]), state) for seq in out["seq"]]

    state = State()
    assert batch(1, 1) == []  # its journey is not known yet
    assert batch(5, journey=True) == [1, 5]
    assert batch(5, 1) == []
    assert batch(2, 7, 8) == [2] and state.get[0]
    assert batch(3, 4, 9) == []
    assert state.get[1:] == (False, None, None, None, 0, 0, 0, [], [], [])
    state = State()
    batch(*range(1, 3), journey=True)
    assert state.get[5:] == (2, 2_000_000, 0, [], [], [])  # all have come: only sums are kept


def test_files_much_older_than_the_newest_are_read(spark, tmp_path):
    capture, out = str(tmp_path / "capture"), str(tmp_path / "out")

    def add(offset, age_days):
        known = set(os.listdir(capture)) if os.path.exists(capture) else set()
        spark.createDataFrame([("t", 0, offset)], "topic string, partition int, offset long") \
            .coalesce(1).write.mode("append").parquet(capture)
        for name in set(os.listdir(capture)) - known:
            os.utime(f"{capture}/{name}", (time.time() - age_days * 86400,) * 2)
        (capture_stream(spark, capture).writeStream.format("parquet").trigger(availableNow=True)
         .option("checkpointLocation", f"{out}-c").start(out).awaitTermination())
        return spark.read.parquet(out).count()

    assert (add(1, 0), add(2, 30)) == (1, 2)


def test_continuous_feeds_go_on_after_an_earlier_stream_has_ended(spark, tmp_path):
    capture, feed = str(tmp_path / "capture"), "weather_data"
    spark.createDataFrame([], MESSAGE_SCHEMA).write.parquet(capture)
    (capture_stream(spark, capture).writeStream.format("noop").trigger(availableNow=True)
     .option("checkpointLocation", str(tmp_path / "c")).start().awaitTermination())
    create_feed_tables(spark, str(tmp_path / "stored"), [feed])
    targets = ingest.targets_for(str(tmp_path / "stored"), str(tmp_path / "out"), [feed])
    run = threading.Thread(target=ingest.run_feeds, kwargs={
        "spark": spark, "records": lambda topic: capture_stream(spark, capture),
        "targets": targets, "available_now": False, "processing_time": "1 second"})
    run.start()
    run.join(6)
    assert run.is_alive()
    for query in spark.streams.active:
        query.stop()
    run.join(30)
    assert not run.is_alive()
