import json
import os
from datetime import datetime, timezone

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from support import data_root

from urbanflow.feeds import FEEDS, MESSAGE_SCHEMA, WEATHER
from urbanflow.functions.payload import parse_payload
from urbanflow.plans import messages as m



def _records(spark, values):
    rows = [("weather_data", 0, i, datetime(2026, 3, 2), 0, None,
             None if v is None else v.encode("utf-8")) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def test_parse_payload_cases(spark):
    # Made-up payloads covering the parsing rules.
    values = [
        '{"id": "a", "timestamp": "2026-03-02T07:00:01+07:00", "temperature": 1.5, "humidity": 3}',
        '{"id": "b", "timestamp": 1772409600, "temperature": "1.5"}',
        '[{"id": "c"}]',
        '',
        None,
        '{"id": "d", "temperature": NaN, "weather_condition": 7, "humidity": 3000000000}',
        '{"ID": "e", "extra": 1}',
        '{"id": " f ", "weather_condition": " Cloudy"}\n',
        '{"id": "g", "humidity": 3.5}',
        '{"id": "h", "timestamp": "soon"}',
    ]
    out = {r.offset: r for r in parse_payload(_records(spark, values), WEATHER,
                                              keep=("offset",)).collect()}
    assert out[0].timestamp == datetime(2026, 3, 2, 0, 0, 1) and not out[0].malformed
    assert out[0].humidity == 3 and out[0].temperature == 1.5
    assert out[1].timestamp == datetime(2026, 3, 2) and out[1].temperature is None
    assert out[1].malformed
    assert out[2].id is None and out[2].malformed
    assert out[3].malformed and out[4].malformed and out[4].id is None
    assert out[5].temperature != out[5].temperature and out[5].weather_condition == "7"
    assert out[5].humidity is None and out[5].malformed
    assert out[6].id is None and not out[6].malformed
    assert out[7].id == " f " and out[7].weather_condition == " Cloudy" and not out[7].malformed
    assert out[8].humidity is None and out[8].malformed
    assert out[9].timestamp is None and out[9].malformed


def test_publish_round_trip(spark):
    root = os.path.join(data_root(), "sf0.01")
    published = m.topic_publish(spark, root)
    rec = published.select(
        "topic", F.lit(0).alias("partition"), F.monotonically_increasing_id().alias("offset"),
        F.lit(None).cast("timestamp").alias("timestamp"), F.lit(0).alias("timestampType"),
        F.lit(None).cast("binary").alias("key"), "value")
    back = parse_payload(rec, WEATHER)
    assert back.where("malformed").count() == 0
    stored = spark.read.parquet(os.path.join(root, "weather_data.parquet"))
    cols = WEATHER.field_names
    orig = stored.select(*[F.col(c).cast("timestamp") if c == "timestamp" else F.col(c)
                           for c in cols])
    has_nan = " OR ".join(f"isnan({c.name})" for c in WEATHER.columns
                          if c.dtype.typeName() == "double")
    assert orig.where(f"NOT ({has_nan})").exceptAll(back.select(*cols)).count() == 0
    assert published.count() == stored.count()


def _brute_late(root):
    msgs = pq.read_table(os.path.join(root, "feed_messages.parquet")).to_pylist()
    seen, out = set(), {}
    for r in msgs:
        key = (r["topic"], r["partition"], r["offset"])
        if r["topic"] not in FEEDS or key in seen:
            continue
        seen.add(key)
        try:
            obj = json.loads(r["value"].decode("utf-8", errors="replace"))
        except (ValueError, AttributeError):
            continue
        if not isinstance(obj, dict):
            continue
        t = obj.get("timestamp")
        if isinstance(t, bool) or t is None:
            continue
        if isinstance(t, int):
            ev = datetime.fromtimestamp(t, timezone.utc).replace(tzinfo=None)
        elif isinstance(t, str):
            try:
                ev = datetime.fromisoformat(t.strip())
            except ValueError:
                continue
            if ev.tzinfo:
                ev = ev.astimezone(timezone.utc).replace(tzinfo=None)
        else:
            continue
        delay = (r["timestamp"] - ev).total_seconds()
        if delay > 600:
            out[key] = round(delay, 6)
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_late_messages_brute_force(spark, folder):
    root = os.path.join(data_root(), folder)
    got = {(r.topic, r.partition, r.offset): round(r.delay_s, 6)
           for r in m.late_messages(spark, root).collect()}
    assert got == _brute_late(root)


def test_topic_source_distinct_records(spark):
    root = os.path.join(data_root(), "odd")
    got = m.topic_source(spark, root)
    assert got.columns == ["topic", "partition", "offset", "timestamp", "value"]
    raw = spark.read.parquet(os.path.join(root, "feed_messages.parquet"))
    want = raw.where(F.col("topic").isin(list(FEEDS))).select(
        "topic", "partition", "offset").distinct().count()
    assert got.count() == want
    assert got.groupBy("topic", "partition", "offset").count().where("count > 1").count() == 0


def test_fan_out_five_messages_per_row(spark):
    root = os.path.join(data_root(), "sf0.001")
    out = m.fan_out_feeds(spark, root)
    n = spark.read.parquet(os.path.join(root, "vehicle_data.parquet")).count()
    counts = {r.topic: r["count"] for r in out.groupBy("topic").count().collect()}
    assert counts == {f: n for f in FEEDS}
    gps = parse_payload(out.where("topic = 'gps_data'").select(
        "topic", F.lit(0).alias("partition"), F.lit(0).cast("long").alias("offset"),
        F.lit(None).cast("timestamp").alias("timestamp"), F.lit(0).alias("timestampType"),
        F.lit(None).cast("binary").alias("key"), "value"), FEEDS["gps_data"])
    assert gps.where("vehicle_type = 'private'").count() == n
    assert gps.where("malformed").count() == 0


def _brute_weather(root):
    """Parsed id, condition, humidity, temperature and malformed flag, one record at a time."""
    msgs = pq.read_table(os.path.join(root, "feed_messages.parquet")).to_pylist()
    out = {}
    for r in msgs:
        if r["topic"] != "weather_data":
            continue
        key = (r["partition"], r["offset"])
        text = None if r["value"] is None else r["value"].decode("utf-8", errors="replace")
        try:
            obj = json.loads(text) if text is not None and text.strip() else None
        except ValueError:
            obj = None
        if not isinstance(obj, dict):
            out[key] = (None, None, None, None, True)
            continue
        bad = False

        def text_field(v):
            return v if v is None or isinstance(v, str) else json.dumps(v, separators=(",", ":"))

        def int_field(v):
            nonlocal bad
            if v is None:
                return None
            if isinstance(v, int) and not isinstance(v, bool) and -2**31 <= v < 2**31:
                return v
            bad = True
            return None

        def double_field(v):
            nonlocal bad
            if v is None:
                return None
            if isinstance(v, (int, float)) and not isinstance(v, bool):
                return float(v)
            bad = True
            return None

        def time_field(v):
            nonlocal bad
            if v is None or (isinstance(v, int) and not isinstance(v, bool)):
                return
            if isinstance(v, str):
                try:
                    datetime.fromisoformat(v.strip().replace("Z", "+00:00"))
                    return
                except ValueError:
                    pass
            bad = True

        for name in ("precipitation", "wind_speed", "air_quality_index"):
            double_field(obj.get(name))
        time_field(obj.get("timestamp"))
        row = (text_field(obj.get("id")), text_field(obj.get("weather_condition")),
               int_field(obj.get("humidity")), double_field(obj.get("temperature")))
        out[key] = row + (bad,)
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_parse_payload_brute_force(spark, folder):
    root = os.path.join(data_root(), folder)
    want = _brute_weather(root)
    got = {}
    for r in m.parse_weather_payloads(spark, root).collect():
        t = r.temperature
        got[(r.partition, r.offset)] = (r.id, r.weather_condition, r.humidity,
                                        None if t is None else t, r.malformed)
    assert set(got) == set(want)
    for k, w in want.items():
        g = got[k]
        # NaN compares unequal; compare the rest and the NaN-ness
        same = all((a == b) or (a != a and b != b) for a, b in zip(g[:4], w[:4]))
        assert same and g[4] == w[4], (k, g, w)
