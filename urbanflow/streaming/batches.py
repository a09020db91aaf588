"""Write-once micro-batch outputs.

Every streaming job writes each micro-batch's output into a new folder,
``<root>/batch_id=<N>/attempt=<id>``, and then records that attempt with an
empty marker file, ``<root>/_commits/<N>_<id>``.  Readers read only committed
attempts.  A batch replayed after a failure finds its marker and writes
nothing again; an attempt that was cut short before its marker is never read.
Nothing is deleted or overwritten, so a replay can never remove rows that an
earlier run stored.  Read these folders through ``read_batches``: a plain
read of the root would also see attempts that were never committed.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def committed(spark: SparkSession, root: str) -> dict[int, str]:
    """Committed batch ids and the folder of each one's attempt.

    A marker is an empty file named ``<batch id>_<attempt>``, so one listing
    of the marker folder finds every commit.
    """
    p, fs = _fs(spark, f"{root}/_commits")
    if not fs.exists(p):
        return {}
    out = {}
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        batch, _, attempt = name.partition("_")
        if batch.isdigit() and attempt and int(batch) not in out:
            out[int(batch)] = f"{root}/batch_id={int(batch)}/attempt={attempt}"
    return out


def _mark(spark: SparkSession, root: str, batch_id: int, attempt: str) -> None:
    p, fs = _fs(spark, f"{root}/_commits/{batch_id}_{attempt}")
    fs.create(p, False).close()


def write_batch(df: DataFrame, root: str, batch_id: int, partition_by: Sequence[str] = (),
                options: dict[str, str] | None = None) -> bool:
    """Write one batch's output once; returns False when it was already committed."""
    spark = df.sparkSession
    if batch_id in committed(spark, root):
        return False
    attempt = uuid.uuid4().hex[:16]
    (df.write.options(**(options or {})).partitionBy(*partition_by).mode("errorifexists")
     .parquet(f"{root}/batch_id={batch_id}/attempt={attempt}"))
    _mark(spark, root, batch_id, attempt)
    return True


def batch_paths(spark: SparkSession, root: str, before: int | None = None,
                after: int | None = None, upto: int | None = None) -> list[str]:
    """Folders of the committed batches in a range of ids, oldest first."""
    done = committed(spark, root)
    return [done[b] for b in sorted(done)
            if (before is None or b < before) and (after is None or b > after)
            and (upto is None or b <= upto)]


def read_batches(spark: SparkSession, root: str, schema: T.StructType,
                 before: int | None = None, after: int | None = None,
                 upto: int | None = None) -> DataFrame:
    """Rows of the committed batches (only ids in the given range)."""
    paths = batch_paths(spark, root, before, after, upto)
    if not paths:
        return spark.createDataFrame([], schema)
    # With a base path, batches may themselves be partitioned.
    rows = spark.read.schema(schema).option("basePath", root).parquet(*paths)
    return rows.select(*schema.names)


def latest(spark: SparkSession, root: str, schema: T.StructType,
           before: int | None = None) -> DataFrame:
    """The newest committed batch (older than ``before`` if given); empty when none."""
    done = {b: p for b, p in committed(spark, root).items() if before is None or b < before}
    if not done:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(done[max(done)])
