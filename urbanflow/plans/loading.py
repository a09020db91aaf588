"""Loading the feed tables from the bus: one job per feed, all feeds, and reports.

Each job streams the records of a bus capture (``<root>/feed_messages.parquet``)
through the feed ingests, writing into a fresh folder under the cluster's
shared folder (``spark.checkpoint.dir``), then reads back what was written.
The stored tables in ``root`` are only read, to reject ids they already hold.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..feeds import FEED_NAMES
from ..operators.layout import write_time_layout
from ..session import new_run_dir
from ..sources.bus import capture_stream
from ..sources.tables import read_feed, table_path
from ..streaming import ingest as si
from .dashboard import page


def run_ingest(spark: SparkSession, root: str, feeds: list[str] | None = None,
               out_root: str | None = None, messages: str = "feed_messages"
               ) -> list[si.FeedTarget]:
    """Ingest the capture's records into the named feeds; returns the targets."""
    out = out_root or new_run_dir(spark, "ingest")
    targets = si.targets_for(root, out, feeds)
    path = table_path(root, messages)
    si.run_feeds(spark, lambda topic: capture_stream(spark, path), targets)
    return targets


def ingest_feed(spark: SparkSession, root: str, feed: str) -> DataFrame:
    """Rows the feed's ingest appended to its table."""
    (target,) = run_ingest(spark, root, [feed])
    return si.appended_rows(spark, target)


def ingest_vehicle(spark: SparkSession, root: str) -> DataFrame:
    return ingest_feed(spark, root, "vehicle_data")


def ingest_gps(spark: SparkSession, root: str) -> DataFrame:
    return ingest_feed(spark, root, "gps_data")


def ingest_traffic(spark: SparkSession, root: str) -> DataFrame:
    return ingest_feed(spark, root, "traffic_data")


def ingest_weather(spark: SparkSession, root: str) -> DataFrame:
    return ingest_feed(spark, root, "weather_data")


def ingest_emergency(spark: SparkSession, root: str) -> DataFrame:
    return ingest_feed(spark, root, "emergency_data")


def stream_all_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Run the five ingests at once; accepted and rejected records per feed."""
    targets = run_ingest(spark, root, FEED_NAMES)
    report = si.outcome_report(spark, targets)
    rejected = sum((F.col(f"rejected_{r}") for r in si.REASONS), F.lit(0))
    return report.select("feed", "accepted", rejected.cast("long").alias("rejected"))


def ingest_stored_lookback(spark: SparkSession, root: str) -> DataFrame:
    """Feed and id of every row that the five ingests append, with stored ids looked up.

    The ids of the stored tables are indexed first, as for feeds that run for long:
    each micro-batch then reads only those parts of the history that may hold its ids.
    """
    path = table_path(root, "feed_messages")
    targets = [si.index_ids(spark, t)
               for t in si.targets_for(root, new_run_dir(spark, "ingest"))]
    si.run_feeds(spark, lambda topic: capture_stream(spark, path), targets)
    parts = [si.appended_rows(spark, t).select(F.lit(t.feed.name).alias("feed"), "id")
             for t in targets]
    return reduce(DataFrame.unionByName, parts)


def topic_to_dashboard(spark: SparkSession, root: str) -> DataFrame:
    """The dashboard page over the feed tables, after all that has arrived is ingested.

    The tables are put in time layout first, where the page finds the newest rows
    and the ingests find stored ids without reading whole tables.
    """
    tables, path = f"{new_run_dir(spark, 'tables')}", table_path(root, "feed_messages")
    for feed in FEED_NAMES:
        write_time_layout(read_feed(spark, root, feed), table_path(tables, feed))
    targets = si.targets_for(tables, new_run_dir(spark, "ingest"))
    si.run_feeds(spark, lambda topic: capture_stream(spark, path), targets)
    return page({t.feed.name: si.whole_table(spark, t) for t in targets})


def ingest_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Every record the five ingests refused, with the first failed rule."""
    targets = run_ingest(spark, root, FEED_NAMES)
    parts = [si.rejected_records(spark, t) for t in targets]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per feed: records, malformed, accepted and rejects by reason."""
    return si.outcome_report(spark, run_ingest(spark, root, FEED_NAMES))


def ingest_field_errors(spark: SparkSession, root: str) -> DataFrame:
    """Per feed and field: records whose value had the wrong type and was stored as NULL."""
    return si.field_error_report(spark, run_ingest(spark, root, FEED_NAMES))
