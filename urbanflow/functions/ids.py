"""Row identifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def random_uuid() -> Column:
    """A random version-4 UUID per row, lower-case 8-4-4-4-12 hex."""
    return F.expr("uuid()")


def assign_ids(df: DataFrame, column: str = "id") -> DataFrame:
    """Give every row a new random UUID.

    ``uuid()`` is non-deterministic, so Spark evaluates it once per row where
    the column is produced; the result should be written or checkpointed
    before it is read twice.
    """
    return df.withColumn(column, random_uuid())


def natural_id(*cols: str | Column, prefix: str = "") -> Column:
    """A stable identifier derived from a natural key, for replays that must repeat ids."""
    parts = [F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit("\u0000"))
             for c in cols]
    return F.concat(F.lit(prefix), F.sha2(F.concat_ws("\u0001", *parts), 256).substr(1, 32))
