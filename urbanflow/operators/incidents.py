"""Incident records: one current row per incident, kept by merging updates.

An incident record carries the values of its current row (the latest by
timestamp with NULL earliest, then processed_at, then id), the first report
time and the number of rows.  A table of records that takes updates is kept as
the incidents' status rows, each once (``merge_rows``), and summarized when it
is read.  So batches may come in any order and grouping, and merging the same
rows again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.timefmt import instant

REPORT_COLUMNS = ["incident_id", "device_id", "type", "status", "last_timestamp", "opened_at",
                  "updates"]
ROW_COLUMNS = ["incident_id", "id", "device_id", "type", "status", "timestamp", "processed_at"]


def merge_rows(rows: DataFrame) -> DataFrame:
    """Status rows of incidents, each once however often it comes; others are left out."""
    rows = rows.select(*ROW_COLUMNS).where(F.col("incident_id").isNotNull())
    return rows.dropDuplicates(["incident_id", "id"])


def summarize(rows: DataFrame) -> DataFrame:
    """The record of each incident in a set of distinct rows (NULL incident ids skipped)."""
    current = F.max(F.struct("timestamp", "processed_at", "id", "device_id", "type", "status"))
    records = rows.where(F.col("incident_id").isNotNull()).groupBy("incident_id").agg(
        current.alias("_current"), F.min("timestamp").alias("opened_at"),
        F.count(F.lit(1)).alias("updates"))
    return records.withColumns({
        **{c: F.col(f"_current.{c}") for c in ("device_id", "type", "status")},
        "last_timestamp": F.col("_current.timestamp")}).select(*REPORT_COLUMNS)


def first_reports(rows: DataFrame) -> DataFrame:
    """Each incident's earliest row with a time, ties by smallest id; its time is opened_at."""
    timed = rows.where(F.col("incident_id").isNotNull() & F.col("timestamp").isNotNull())
    firsts = timed.groupBy("incident_id").agg(
        F.min(F.struct("timestamp", "id", "device_id", "type", "location")).alias("_first"))
    return firsts.select("incident_id", "_first.device_id", "_first.type", "_first.location",
                         F.col("_first.timestamp").alias("opened_at"))


def open_incidents(records: DataFrame, as_of) -> DataFrame:
    """Incidents whose current status is exactly 'Active', with seconds open at ``as_of``."""
    open_s = (F.unix_micros(instant(as_of)) - F.unix_micros("opened_at")) / 1e6
    return records.where(F.col("status") == "Active").select(
        "incident_id", "device_id", "type", "opened_at", open_s.cast("double").alias("open_s"))


def resolution_times(rows: DataFrame) -> DataFrame:
    """First report to first 'Resolved' row, per resolved incident."""
    d = rows.where(F.col("incident_id").isNotNull() & F.col("timestamp").isNotNull())
    agg = d.groupBy("incident_id").agg(
        F.min("timestamp").alias("opened_at"),
        F.min(F.when(F.col("status") == "Resolved", F.col("timestamp"))).alias("resolved_at"))
    secs = (F.unix_micros("resolved_at") - F.unix_micros("opened_at")).cast("double") / 1e6
    return agg.where(F.col("resolved_at").isNotNull()).select(
        "incident_id", "opened_at", "resolved_at", secs.alias("resolution_s"))
