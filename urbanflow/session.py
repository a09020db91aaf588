"""Session settings and the shared work folder.

Importing the package starts no session.  ``build_session`` is for command-line
use; library functions accept whatever session the caller owns and only pin
the settings that results depend on (UTC time zone).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings that make results independent of the machine the job runs on.
RESULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
}

# Settings tuned for large inputs; callers can override them.
SCALE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Many shuffle partitions, coalesced at run time to about 256 MB each.
    "spark.sql.shuffle.partitions": "2000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    # Large keyed state (streaming) lives in RocksDB, not the executor heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str | None = None, app: str = "urbanflow", **conf) -> SparkSession:
    """A session with the large-input defaults, or the running one unchanged.

    A session that already runs keeps its own settings; only the time zone
    is pinned.
    """
    active = SparkSession.getActiveSession()
    if active is not None:
        pin_result_settings(active)
        return active
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for k, v in {**RESULT_SETTINGS, **SCALE_SETTINGS, "spark.ui.enabled": "false", **conf}.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    pin_result_settings(spark)
    return spark


def pin_result_settings(spark: SparkSession) -> None:
    """Pin the time zone: stored times are UTC without zone."""
    for k, v in RESULT_SETTINGS.items():
        spark.conf.set(k, v)
    spark.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir``.  The library never falls back to a
    machine-local folder: on a cluster that would lose data with an executor.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        if jdir.isDefined():
            path = jdir.get()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return str(path).rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/urbanflow/{label}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """The rows, written to the shared folder and read back.

    What follows starts from there, also after an executor is lost, and values
    made at random stay the same.
    """
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def local_path(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p))


def is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p) and fs.getFileStatus(p).isFile())


__all__ = [
    "build_session", "pin_result_settings", "shared_dir", "new_run_dir", "exists",
    "is_file", "local_path", "stored",
]
