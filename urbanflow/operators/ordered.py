"""Ordered per-key computations that stay spread out when one key is huge.

A plain ``Window.partitionBy(device_id)`` sends every row of a device to one
task; when one device holds a third of a feed, that task holds a third of the
data.  The helpers here split each key's rows into ordered buckets (an hour of
event time, a range of sequence numbers) and compute inside each
``(key, bucket)`` group.  What crosses bucket borders (the last row of the
previous bucket, the running total before a bucket) is computed on a small
per-bucket summary and joined back on ``(key, bucket)``, which is how the big
side is already partitioned.  Results equal a single window over each key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

BUCKET = "_bucket"


def time_bucket(ts: str | Column, seconds: int = 3600) -> Column:
    """Monotone bucket number of a timestamp: whole periods since the epoch."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_micros(t) / F.lit(seconds * 1_000_000))


def _zero(dtype: T.DataType) -> Column:
    if isinstance(dtype, T.StringType):
        return F.lit("")
    if isinstance(dtype, T.BooleanType):
        return F.lit(False)
    return F.lit(0).cast(dtype)


def group_columns(keys: Sequence[str]) -> list[str]:
    """Names of the NULL-safe key columns ``with_group_key`` adds for ``keys``."""
    return [name for i in range(len(keys)) for name in (f"_k{i}", f"_n{i}")]


def with_group_key(df: DataFrame, keys: Sequence[str], nullable: bool = True
                   ) -> tuple[DataFrame, list[str]]:
    """Add NULL-safe key columns: (value or a zero, is-NULL) per key.

    Windows and joins both use exactly these columns, so the partitioning a
    window creates is the one the join back needs, and only the small
    per-bucket summary is shuffled for the join.  Keys that cannot be NULL
    are used as they are, which keeps a partitioning on them usable.
    """
    if not nullable:
        return df, list(keys)
    cols = []
    for i, k in enumerate(keys):
        dtype = df.schema[k].dataType
        df = df.withColumn(f"_k{i}", F.coalesce(F.col(k), _zero(dtype)))
        df = df.withColumn(f"_n{i}", F.col(k).isNull())
        cols += [f"_k{i}", f"_n{i}"]
    return df, cols


def _join_back(df: DataFrame, summary: DataFrame, group: Sequence[str]) -> DataFrame:
    """Attach per-(key, bucket) summary columns with a plain equi-join."""
    return df.join(summary, list(group) + [BUCKET], "left")


def previous_row(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                 carry: Sequence[str], bucket: Column, prefix: str = "prev_",
                 nullable_keys: bool = True, keep_group: bool = False) -> DataFrame:
    """Add ``prefix + c`` for each carried column: its value on the previous row.

    Rows are ordered by ``order`` (ascending, never NULL) within each key;
    ``bucket`` must not decrease along that order.  The first row of a key
    gets NULLs and ``has_prev`` false.  With ``keep_group`` the key columns and
    ``_bucket`` stay, so a following ``running_sum(..., group=...)`` reuses
    the partitioning instead of shuffling again.
    """
    packed = F.struct(*[F.col(c).alias(c) for c in list(order) + list(carry)])
    d, group = with_group_key(df.withColumn(BUCKET, bucket), keys, nullable_keys)
    inner = Window.partitionBy(*group, BUCKET).orderBy(*order)
    d = d.withColumn("_prev", F.lag(packed).over(inner))
    # Last row of each bucket: the largest packed value, since order leads.
    last = d.groupBy(*group, BUCKET).agg(F.max(packed).alias("_last"))
    last = last.withColumn(
        "_bprev", F.lag("_last").over(Window.partitionBy(*group).orderBy(BUCKET))
    ).drop("_last")
    d = _join_back(d, last, group)
    prev = F.when(F.col("_prev").isNotNull(), F.col("_prev")).otherwise(F.col("_bprev"))
    d = d.withColumn("_p", prev)
    for c in carry:
        d = d.withColumn(prefix + c, F.col("_p").getField(c))
    for c in order:
        if c not in carry:
            d = d.withColumn(prefix + c, F.col("_p").getField(c))
    own = [] if (not nullable_keys or keep_group) else group
    d = d.withColumn("has_prev", F.col("_p").isNotNull()).drop("_prev", "_bprev", "_p", *own)
    return d if keep_group else d.drop(BUCKET)


def running_sum(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                values: dict[str, Column], bucket: Column | None, total_suffix: str | None = None,
                nullable_keys: bool = True, keep_bucket: bool = False,
                group: Sequence[str] | None = None) -> DataFrame:
    """Add an inclusive running sum per key for each named value expression.

    With ``total_suffix``, also add each key's grand total as ``name + suffix``.
    ``bucket=None`` uses a ``_bucket`` column the frame already has (for
    example one it is partitioned on); ``keep_bucket`` leaves it in place.
    ``group`` names key columns the frame already has (from ``previous_row``
    with ``keep_group``); they are used as they are and dropped at the end.
    """
    base = df if bucket is None else df.withColumn(BUCKET, bucket)
    if group is not None:
        d, group, nullable_keys = base, list(group), True
    else:
        d, group = with_group_key(base, keys, nullable_keys)
    for name, expr in values.items():
        d = d.withColumn(f"_v_{name}", expr)
    inner = (Window.partitionBy(*group, BUCKET).orderBy(*order)
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    for name in values:
        d = d.withColumn(f"_in_{name}", F.sum(f"_v_{name}").over(inner))
    totals = d.groupBy(*group, BUCKET).agg(
        *[F.sum(f"_v_{name}").alias(f"_t_{name}") for name in values])
    before = (Window.partitionBy(*group).orderBy(BUCKET)
              .rowsBetween(Window.unboundedPreceding, -1))
    whole = Window.partitionBy(*group)
    cols = []
    for name in values:
        cols.append(F.coalesce(F.sum(f"_t_{name}").over(before), F.lit(0)).alias(f"_o_{name}"))
        if total_suffix is not None:
            cols.append(F.sum(f"_t_{name}").over(whole).alias(f"_g_{name}"))
    summary = totals.select(*group, BUCKET, *cols)
    d = _join_back(d, summary, group)
    for name in values:
        d = d.withColumn(name, F.col(f"_in_{name}") + F.col(f"_o_{name}"))
        if total_suffix is not None:
            d = d.withColumn(name + total_suffix, F.col(f"_g_{name}"))
    drop = [c for c in d.columns if c.startswith(("_v_", "_in_", "_o_", "_g_"))]
    if not keep_bucket:
        drop.append(BUCKET)
    if nullable_keys:
        drop += group
    return d.drop(*drop)


def running_max_before(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                       value: Column, name: str, bucket: Column,
                       keep_group: bool = False) -> DataFrame:
    """Add ``name``: the largest ``value`` over the earlier rows of each key.

    NULL for a key's first row.  Within a bucket a window takes the maximum of
    the rows before; across buckets the maxima of earlier buckets come from a
    per-bucket summary joined back on (key, bucket).  With ``keep_group`` the
    key columns and ``_bucket`` stay for a following ``running_sum``.
    """
    d, group = with_group_key(df.withColumn(BUCKET, bucket), keys)
    d = d.withColumn("_mx_v", value)
    inner = (Window.partitionBy(*group, BUCKET).orderBy(*order)
             .rowsBetween(Window.unboundedPreceding, -1))
    d = d.withColumn("_mx_in", F.max("_mx_v").over(inner))
    tops = d.groupBy(*group, BUCKET).agg(F.max("_mx_v").alias("_mx_t"))
    before = (Window.partitionBy(*group).orderBy(BUCKET)
              .rowsBetween(Window.unboundedPreceding, -1))
    summary = tops.select(*group, BUCKET, F.max("_mx_t").over(before).alias("_mx_o"))
    d = _join_back(d, summary, group)
    d = d.withColumn(name, F.greatest("_mx_in", "_mx_o")).drop("_mx_v", "_mx_in", "_mx_o")
    return d if keep_group else d.drop(BUCKET, *group)


def trailing_window(df: DataFrame, keys: Sequence[str], ts: str, seconds: int, value: Column,
                    count: str, total: str, bucket_seconds: int | None = None) -> DataFrame:
    """Count and sum, for each row, of its key's non-NULL values with time in (t - seconds, t].

    A value enters at its time and leaves ``seconds`` later, so one running sum
    over entries and exits gives every window, at a cost in proportion to the
    rows. Sums are decimals with 12 places: what leaves cancels exactly. Values of
    10^20 and more count as infinite, and a sum with them is infinite. Buckets
    are at least as long as a window; a value still present when its bucket ends
    enters the next one too, so no group spans more than a bucket.
    """
    width = max(bucket_seconds or seconds, seconds)
    at, span = F.unix_micros(F.col(ts)), F.lit(seconds * 1_000_000)
    own = time_bucket(ts, width)
    later = time_bucket(F.timestamp_micros(at + span), width)

    def event(bucket: Column, time: Column, sign: int, is_row: bool) -> Column:
        def signed(c: str) -> Column:
            return F.when(F.col("_x").isNotNull(), F.col(c) * F.lit(sign)).alias(c)

        return F.struct(bucket.alias("b"), time.alias("t"), F.lit(is_row).alias("own"),
                        *(signed(c) for c in ("_n", "_exact", "_high", "_low")))

    def when(c: Column) -> Column:
        return F.when(c, 1).otherwise(0)

    large = F.abs("_x") >= 1e20
    d = df.withColumn("_x", value.cast("double")).withColumns({
        "_n": F.lit(1), "_high": when(large & (F.col("_x") > 0)),
        "_low": when(large & (F.col("_x") < 0)),
        "_exact": F.when(~large, F.col("_x")).otherwise(0).try_cast("decimal(32,12)")})
    events = F.array(event(own, at, 1, True), F.when(later != own, event(later, at, 1, False)),
                     event(later, at + span, -1, False))
    d = d.withColumn("_e", F.explode(F.filter(events, lambda e: e.isNotNull())))
    d = d.withColumns({BUCKET: F.col("_e.b"), "_t": F.col("_e.t")})
    frame = (Window.partitionBy(*keys, BUCKET).orderBy("_t")
             .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    sums = {c: F.sum(f"_e.{c}").over(frame) for c in ("_n", "_exact", "_high", "_low")}
    d = d.withColumns(sums)
    infinite = F.when((F.col("_high") > 0) & (F.col("_low") > 0), float("nan")).when(
        F.col("_high") > 0, float("inf")).when(F.col("_low") > 0, float("-inf"))
    d = d.withColumn(count, F.coalesce("_n", F.lit(0)))
    d = d.withColumn(total, F.coalesce(infinite, F.col("_exact").cast("double")))
    return d.where("_e.own").drop(BUCKET, "_e", "_t", "_x", *sums)
