"""Approximate aggregates that stay small however large the table grows.

Distinct counts use HyperLogLog++ and quantiles Spark's mergeable quantile
summaries, both built in and aggregated map-side.  Heavy hitters use a
Misra-Gries summary: every task keeps at most ``k`` counters, the summaries
of all tasks are merged after one small shuffle, and each count is
underestimated by at most N / (k + 1) for N rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

DISTINCT_RSD = 0.01        # relative standard deviation of distinct counts
QUANTILE_ACCURACY = 10000  # rank error at most n / accuracy
SUMMARY_COUNTERS = 1000    # counters per Misra-Gries summary


def approx_distinct(df: DataFrame, column: str, name: str, rsd: float = DISTINCT_RSD
                    ) -> DataFrame:
    """One row: estimated number of distinct non-NULL values (0 when none)."""
    return df.agg(F.approx_count_distinct(column, rsd).cast("long").alias(name))


def approx_quantiles(df: DataFrame, column: str, probabilities: list[float],
                     accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """One row per probability with a value of the column at about that rank.

    NULL and NaN values are left out; with no values the value is NULL.
    """
    x = F.when(~F.isnan(column), F.col(column))
    probs = F.array(*[F.lit(float(p)) for p in probabilities])
    q = df.agg(F.percentile_approx(x, probs, accuracy).alias("_q"))
    none = F.array(*[F.lit(None).cast("double") for _ in probabilities])
    pairs = F.arrays_zip(probs.alias("probability"), F.coalesce("_q", none).alias("value"))
    out = q.select(F.explode(pairs).alias("_p"))
    return out.select(F.col("_p.probability").alias("probability"),
                      F.col("_p.value").alias(column))


def _shrink(counts: pd.Series, k: int) -> pd.Series:
    """Keep the k largest counters, lowering all by the (k+1)-th count."""
    if len(counts) <= k:
        return counts
    cut = counts.nlargest(k + 1).iloc[-1]
    kept = counts - cut
    return kept[kept > 0]


def misra_gries(df: DataFrame, column: str, k: int = SUMMARY_COUNTERS) -> DataFrame:
    """Per-task Misra-Gries summaries of a column: (value, count, rows) rows.

    ``rows`` is the number of rows the task saw; it is carried on every
    counter row, and once on an empty-value marker when the summary is empty.
    """
    schema = T.StructType([T.StructField(column, T.StringType()),
                           T.StructField("_count", T.LongType()),
                           T.StructField("_rows", T.LongType()),
                           T.StructField("_marker", T.BooleanType())])

    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="int64")
        rows = 0
        for b in batches:
            vals = b[column].dropna()
            rows += len(vals)
            if len(vals) == 0:
                continue
            summary = summary.add(vals.value_counts(), fill_value=0).astype("int64")
            summary = _shrink(summary, k)
        out = pd.DataFrame({column: summary.index.astype(str), "_count": summary.values,
                            "_rows": 0, "_marker": False})
        marker = pd.DataFrame({column: [None], "_count": [0], "_rows": [rows], "_marker": [True]})
        yield pd.concat([out, marker], ignore_index=True)

    return df.select(column).mapInPandas(summarize, schema)


def heavy_hitters(df: DataFrame, column: str, top: int = 10, k: int = SUMMARY_COUNTERS
                  ) -> DataFrame:
    """Up to ``top`` most frequent non-NULL values with estimated counts.

    Per-task summaries are merged by adding counters; a merged counter is low
    by at most N / (k + 1), so any value above that share of rows is listed.
    """
    parts = misra_gries(df, column, k).where(~F.col("_marker"))
    merged = parts.groupBy(column).agg(F.sum("_count").alias("est"))
    order = [F.col("est").desc(), F.col(column).asc()]
    best = merged.orderBy(*order).limit(top)
    return best.select(column, F.col("est").cast("long").alias("est_count"))


__all__ = ["approx_distinct", "approx_quantiles", "heavy_hitters", "misra_gries"]
