"""The bucketed ordered helpers against plain per-key computations in pandas."""

import random
from datetime import datetime, timedelta

import pandas as pd
from pyspark.sql import functions as F

from urbanflow.operators.ordered import previous_row, running_sum, time_bucket, trailing_window


def _rows(n=3000, seed=11):
    # Made-up readings: one key holds over a third of the rows, some keys are
    # NULL or empty text, and times repeat so ties are broken by id.
    rng = random.Random(seed)
    t0 = datetime(2026, 3, 2)
    out = []
    for i in range(n):
        r = rng.random()
        key = "hot" if r < 0.4 else None if r < 0.45 else "" if r < 0.5 else f"k{rng.randint(0, 30)}"
        ts = t0 + timedelta(seconds=rng.randint(0, 86400 * 2) // 7 * 7)
        out.append((f"id{i:05d}", key, ts, rng.randint(-5, 5)))
    return out


def _frame(spark):
    return spark.createDataFrame(_rows(), "id string, k string, ts timestamp, v int")


def _pdf():
    return pd.DataFrame(_rows(), columns=["id", "k", "ts", "v"])


def test_previous_row_matches_lag(spark):
    got = previous_row(_frame(spark), ["k"], ["ts", "id"], ["v"], time_bucket("ts", 600))
    got = {r.id: (r.prev_v, r.prev_id, r.has_prev) for r in got.collect()}
    pdf = _pdf().assign(kk=lambda d: d.k.fillna("<null key>")).sort_values(["kk", "ts", "id"])
    pdf["pv"] = pdf.groupby("kk").v.shift()
    pdf["pid"] = pdf.groupby("kk").id.shift()
    for r in pdf.itertuples():
        pv = None if pd.isna(r.pv) else int(r.pv)
        pid = None if pd.isna(r.pid) else r.pid
        assert got[r.id] == (pv, pid, pid is not None), r


def test_running_sum_matches_cumsum(spark):
    got = running_sum(_frame(spark), ["k"], ["ts", "id"], {"s": F.col("v").cast("long")},
                      time_bucket("ts", 600), total_suffix="_all")
    got = {r.id: (r.s, r.s_all) for r in got.collect()}
    pdf = _pdf().assign(kk=lambda d: d.k.fillna("<null key>")).sort_values(["kk", "ts", "id"])
    pdf["s"] = pdf.groupby("kk").v.cumsum()
    pdf["all"] = pdf.groupby("kk").v.transform("sum")
    for r in pdf.itertuples():
        assert got[r.id] == (r.s, r.all), r


def test_trailing_window_matches_brute_force(spark):
    got = trailing_window(_frame(spark), ["k"], "ts", 3600, F.col("v"), "n", "t")
    got = {r.id: (r.n, r.t) for r in got.collect()}
    pdf = _pdf()
    pdf["kk"] = pdf.k.fillna("<null key>")
    for kk, g in pdf.groupby("kk"):
        ts = g.ts.to_numpy()
        for r in g.itertuples():
            m = (ts > r.ts - pd.Timedelta(seconds=3600)) & (ts <= r.ts)
            assert got[r.id] == (int(m.sum()), int(g.v.to_numpy()[m].sum())), r


def test_running_max_before_matches_cummax(spark):
    from urbanflow.operators.ordered import running_max_before
    got = running_max_before(_frame(spark), ["k"], ["ts", "id"], F.col("v"), "m",
                             time_bucket("ts", 600))
    got = {r.id: r.m for r in got.collect()}
    pdf = _pdf().assign(kk=lambda d: d.k.fillna("<null key>")).sort_values(["kk", "ts", "id"])
    pdf["m"] = pdf.groupby("kk").v.transform(lambda s: s.cummax().shift())
    for r in pdf.itertuples():
        assert got[r.id] == (None if pd.isna(r.m) else int(r.m)), r


def test_trailing_window_counts_infinite_and_very_large_values(spark):
    """Made-up readings, a minute apart, in windows of two minutes."""
    inf, values = float("inf"), [1.0, 4e14, float("inf"), 2.0, None, float("-inf"), 0.5, 3.0]
    rows = [("a", 60 * i, v) for i, v in enumerate(values)]
    readings = spark.createDataFrame(rows, "k string, s long, v double").withColumn(
        "t", F.timestamp_seconds("s"))
    got = trailing_window(readings, ["k"], "t", 120, F.col("v"), "n", "total").orderBy("s").collect()
    assert [(r.n, r.total) for r in got] == [
        (1, 1.0), (2, 4e14 + 1), (2, inf), (2, inf), (1, 2.0), (1, -inf), (2, -inf), (2, 3.5)]
