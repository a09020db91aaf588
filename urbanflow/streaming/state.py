"""Tables kept current by streaming jobs.

Two layouts, both safe when a micro-batch is replayed after a failure:

*Versioned* (small tables such as a newest-N list): a micro-batch reads the
newest version written by an earlier batch, merges its rows in and writes the
result as the version of its own batch id.  A replay finds that version
already committed and keeps it.

*Merge on read* (keyed tables that grow with the data: latest row per device,
incident records, sessions): a micro-batch writes only its own partial result
under ``deltas``, so its cost follows the batch, not the table.
Readers combine the newest compacted base with the deltas after it, using the
table's merge function, which must be associative and commutative.
``compact`` folds the deltas into a new base.  Every write goes through
:mod:`urbanflow.streaming.batches`: written once, committed by a marker,
never overwritten, so readers never see a partial one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from . import batches


def read_version(spark: SparkSession, path: str, schema: T.StructType,
                 before: int | None = None) -> DataFrame:
    """The newest version (older than ``before`` if given); empty when none."""
    return batches.latest(spark, path, schema, before)


def write_version(df: DataFrame, path: str, batch_id: int) -> None:
    """Write the version of one micro-batch; a replay keeps the committed one."""
    batches.write_batch(df, path, batch_id)


def latest_version(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return read_version(spark, path, schema)


# ---------------------------------------------------------------- merge on read

def append_delta(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's partial result once."""
    batches.write_batch(df, f"{path}/deltas", batch_id)


def _committed_base(spark: SparkSession, path: str) -> int | None:
    done = batches.committed(spark, f"{path}/base")
    return max(done) if done else None


def _with_base(spark: SparkSession, path: str, schema: T.StructType, deltas: DataFrame,
               base_id: int | None) -> DataFrame:
    if base_id is None:
        return deltas
    # A newer base may have come since; it would hold some of these deltas, too.
    base = batches.read_batches(spark, f"{path}/base", schema, after=base_id - 1, upto=base_id)
    return base.unionByName(deltas)


def read_merged(spark: SparkSession, path: str, schema: T.StructType,
                merge: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The table: ``merge`` over the newest base and every delta after it."""
    base_id = _committed_base(spark, path)
    deltas = batches.read_batches(spark, f"{path}/deltas", schema, after=base_id)
    return merge(_with_base(spark, path, schema, deltas, base_id))


def last_committed_batch(spark: SparkSession, checkpoint: str) -> int | None:
    """Id of the newest micro-batch the streaming query has committed."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(f"{checkpoint}/commits")
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return None
    ids = [int(s.getPath().getName()) for s in fs.listStatus(p)
           if s.getPath().getName().isdigit()]
    return max(ids) if ids else None


def compact(spark: SparkSession, path: str, schema: T.StructType,
            merge: Callable[[DataFrame], DataFrame], checkpoint: str) -> int | None:
    """Fold the deltas of committed batches into a new base; returns its batch id.

    Only batches the query has committed are folded, so a batch that may still
    be replayed never enters a base.  Bases are written once, like deltas.
    """
    upto = last_committed_batch(spark, checkpoint)
    base_id = _committed_base(spark, path)
    if upto is None or (base_id is not None and upto <= base_id):
        return base_id
    deltas = batches.read_batches(spark, f"{path}/deltas", schema, after=base_id, upto=upto)
    batches.write_batch(merge(_with_base(spark, path, schema, deltas, base_id)),
                        f"{path}/base", upto)
    return upto
