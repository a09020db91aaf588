"""Monitoring figures: counts, category breakdowns and newest-first timelines.

Counts and breakdowns aggregate on the map side first, so only one partial
row per group and task crosses the shuffle.  Newest-N queries compile to
``TakeOrderedAndProject``: each task keeps its own N best rows and only those
are merged, so no full sort of the table happens.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def count_rows(df: DataFrame, name: str = "c") -> DataFrame:
    """Exactly one row with the number of rows, NULL-filled rows included."""
    return df.agg(F.count(F.lit(1)).alias(name))


def group_counts(df: DataFrame, column: str, name: str = "count") -> DataFrame:
    """Rows per distinct value; values compare exactly and NULL is one group."""
    return df.groupBy(column).agg(F.count(F.lit(1)).alias(name))


def with_total(df: DataFrame, column: str, name: str = "_total") -> DataFrame:
    """Attach the column's grand total to every row.

    The total is a one-row aggregate joined by broadcast on a constant key,
    so the rows stay where they are and no task gathers them all.
    """
    total = df.agg(F.sum(column).alias(name)).withColumn("_one", F.lit(1))
    return df.withColumn("_one", F.lit(1)).join(F.broadcast(total), "_one").drop("_one")


def group_shares(df: DataFrame, column: str) -> DataFrame:
    """Rows per group and the group's fraction of all rows."""
    counts = with_total(group_counts(df, column), "count")
    return counts.select(column, "count",
                         (F.col("count").cast("double") / F.col("_total")).alias("share"))


def newest_first() -> list[Column]:
    """Newest first: timestamp descending with NULL newest, ties by larger id."""
    return [F.col("timestamp").desc_nulls_first(), F.col("id").desc()]


def oldest_first() -> list[Column]:
    return [F.col("timestamp").asc_nulls_last(), F.col("id").asc()]


def newest(df: DataFrame, n: int, columns: list[str]) -> DataFrame:
    """The n newest rows of the whole table, newest first."""
    return df.orderBy(*newest_first()).limit(n).select(*columns)


def newest_ranked(df: DataFrame, n: int, columns: list[str]) -> DataFrame:
    """The n newest rows with ``rank`` 1 for the newest.

    The window runs over the n rows the limit kept, never over the table.
    """
    top = df.orderBy(*newest_first()).limit(n)
    rank = F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(*newest_first()))
    return top.select(rank.cast("int").alias("rank"), *columns)


def timeline_ascending(df: DataFrame, n: int, value: str) -> DataFrame:
    """The n newest rows, re-sorted oldest first after the limit, with ``pos``."""
    top = df.orderBy(*newest_first()).limit(n)
    pos = F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(*oldest_first()))
    return top.select(pos.cast("int").alias("pos"), "timestamp", value)


def top_groups(df: DataFrame, column: str, n: int, count_name: str = "readings") -> DataFrame:
    """The n most frequent non-NULL values, ties by value ascending, with rank."""
    counts = (df.where(F.col(column).isNotNull())
              .groupBy(column).agg(F.count(F.lit(1)).alias(count_name)))
    order = [F.col(count_name).desc(), F.col(column).asc()]
    top = counts.orderBy(*order).limit(n)
    rank = F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(*order))
    return top.select(rank.cast("int").alias("rank"), column, count_name)


def counts_by_table(tables: dict[str, DataFrame], label: str = "feed",
                    name: str = "c") -> DataFrame:
    """One row per named table with its row count; empty tables give 0.

    The tables are tagged and unioned, then counted in one grouped
    aggregation (one partial count per table and task crosses the shuffle).
    Names are joined from a small list so a table with no rows still appears.
    """
    spark = next(iter(tables.values())).sparkSession
    parts = [df.select(F.lit(t).alias(label)) for t, df in tables.items()]
    u = parts[0]
    for p in parts[1:]:
        u = u.unionByName(p)
    counts = u.groupBy(label).agg(F.count(F.lit(1)).alias(name))
    names = spark.createDataFrame([(t,) for t in tables], f"{label} string")
    return names.join(counts, label, "left").select(
        label, F.coalesce(F.col(name), F.lit(0)).cast("long").alias(name))
