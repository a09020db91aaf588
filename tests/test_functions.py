import random
import struct
from datetime import datetime


from urbanflow.feeds import GPS
from urbanflow.functions.payload import encode_value
from urbanflow.functions.timefmt import format_event_time
from urbanflow.operators.sketches import approx_quantiles


def test_event_time_text(spark):
    rows = [(datetime(2026, 3, 2, 1, 2, 3),), (datetime(2026, 3, 2, 1, 2, 3, 50),), (None,)]
    df = spark.createDataFrame(rows, "t timestamp")
    got = [r.s for r in df.select(format_event_time("t").alias("s")).collect()]
    assert got == ["2026-03-02T01:02:03", "2026-03-02T01:02:03.000050", None]


def test_encode_writes_bare_nan_and_nulls(spark):
    df = spark.createDataFrame(
        [("i", "d", None, float("nan"), "dir", None)],
        "id string, device_id string, timestamp timestamp, speed double, direction string, "
        "vehicle_type string")
    text = df.select(encode_value(GPS).cast("string")).collect()[0][0]
    assert '"speed":NaN' in text and '"timestamp":null' in text and '"vehicle_type":null' in text


def test_quantiles_of_nothing_are_null(spark):
    out = approx_quantiles(spark.createDataFrame([], "speed double"), "speed", [0.5, 0.9])
    assert [(r.probability, r.speed) for r in out.collect()] == [(0.5, None), (0.9, None)]
    nan_only = spark.createDataFrame([(float("nan"),), (None,)], "speed double")
    assert approx_quantiles(nan_only, "speed", [0.5]).collect()[0].speed is None


def test_decode_value_replaces_invalid_bytes(spark):
    from urbanflow.functions.payload import decode_value
    # Made-up byte strings: valid text, stray bytes, a cut multi-byte sequence.
    samples = [b'{"id": "a"}\n', b"\xff\xfeabc", "café".encode() + b"\xc3",
               "กข".encode(), b"", None]
    df = spark.createDataFrame([(v,) for v in samples], "value binary")
    got = [r.t for r in df.select(decode_value("value").alias("t")).collect()]
    want = [None if v is None else v.decode("utf-8", errors="replace") for v in samples]
    assert got == want


def test_event_time_text_reads_back_exactly(spark):
    from datetime import timedelta
    from pyspark.sql import functions as F
    rng = random.Random(3)
    base = datetime(1900, 1, 1)
    times = [base + timedelta(seconds=rng.randint(0, 200 * 365 * 86400),
                              microseconds=rng.choice([0, rng.randint(0, 999_999)]))
             for _ in range(500)]
    df = spark.createDataFrame([(t,) for t in times], "t timestamp")
    back = df.select("t", format_event_time("t").alias("s")).select(
        "t", "s", F.to_timestamp("s").alias("b"))
    for r in back.collect():
        assert r.b == r.t, (r.t, r.s)
        assert ("." in r.s) == (r.t.microsecond != 0)
