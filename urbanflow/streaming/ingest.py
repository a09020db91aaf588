"""Streaming ingest: bus records to feed tables, one streaming query per feed.

Each micro-batch runs the feed's ingest rules (:mod:`urbanflow.plans.ingest`)
and writes three folders under the batch id: accepted rows (the table),
rejects with their reason and raw text (the quarantine) and a ledger of every
record's outcome.  ``foreachBatch`` is at-least-once: a batch that ran but was
not committed runs again after a restart with the same id and the same input.
Each output is written once per batch (:mod:`urbanflow.streaming.batches`): a
replay finds the outputs already committed and skips them, and finishes any
that were not, so nothing is lost or stored twice and nothing is deleted.
Lookups of earlier batches read only committed batches with a smaller id.

Folder layout of one feed's output (``out_dir``)::

    table/        accepted rows, the feed's stored columns
    quarantine/   topic, partition, offset, reason, value
    ledger/       record key, id, outcome, malformed, typed_error, nulled_fields
    checkpoint/   the streaming query's offsets and commits

each holding ``batch_id=N/attempt=<id>`` folders and ``_commits`` markers.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..feeds import FEEDS, FeedSpec
from ..operators.layout import with_event_date
from ..plans.ingest import REASONS, classify, first_records, prepare, split_outcomes
from ..session import pin_result_settings
from ..sources.tables import ID_FILTERS, conform
from . import batches

LEDGER_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("id", T.StringType()),
    T.StructField("outcome", T.StringType()),
    T.StructField("malformed", T.BooleanType()),
    T.StructField("typed_error", T.BooleanType()),
    T.StructField("nulled_fields", T.ArrayType(T.StringType())),
])

REJECT_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("reason", T.StringType()),
    T.StructField("value", T.StringType()),
])


@dataclass(frozen=True)
class FeedTarget:
    """Where one feed's ingest reads stored rows from and writes its output."""

    feed: FeedSpec
    stored_path: str  # the feed table as it is before the run
    out_dir: str
    # Where the stored table's ids are looked up, if not in the table itself; see index_ids.
    ids_path: str | None = None

    @property
    def table_dir(self) -> str:
        return f"{self.out_dir}/table"

    @property
    def quarantine_dir(self) -> str:
        return f"{self.out_dir}/quarantine"

    @property
    def ledger_dir(self) -> str:
        return f"{self.out_dir}/ledger"

    @property
    def checkpoint_dir(self) -> str:
        return f"{self.out_dir}/checkpoint"


def read_batches(spark: SparkSession, path: str, schema: T.StructType,
                 before: int | None = None) -> DataFrame:
    """Rows of the committed micro-batches under ``path`` (only ids < ``before`` if given)."""
    return batches.read_batches(spark, path, schema, before=before)


def utc_now() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None)


class RejectedRecords(RuntimeError):
    """Raised when a feed ingest runs with ``on_violation="fail"`` and a record breaks a rule."""


def batch_writer(target: FeedTarget, clock: Callable[[], datetime] = utc_now,
                 after_write: Callable[[int], None] | None = None,
                 on_violation: str = "quarantine"):
    """The ``foreachBatch`` function of one feed's ingest.

    With ``on_violation="fail"`` a batch holding any rejected record stops the
    stream before anything is written, instead of quarantining the record.
    """
    spec = target.feed

    def earlier(spark: SparkSession, path: str, schema: T.StructType, batch_id: int):
        if not batches.batch_paths(spark, path, before=batch_id):
            return None
        return read_batches(spark, path, schema, before=batch_id)

    def is_written(spark: SparkSession, batch_id: int) -> bool:
        return all(batch_id in batches.committed(spark, root)
                   for root in (target.table_dir, target.quarantine_dir, target.ledger_dir))

    def write_outputs(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        stamp = clock()
        stored = spark.read.parquet(target.ids_path or target.stored_path)
        appended = earlier(spark, target.table_dir, spec.stored_schema, batch_id)
        ledger = earlier(spark, target.ledger_dir, LEDGER_SCHEMA, batch_id)
        prepared = prepare(batch, spec, ledger).persist()
        first = first_records(prepared, spec.key).persist()
        classified = classify(prepared, stored, appended, spec.key, first).persist()
        try:
            out = split_outcomes(classified, spec, stamp)
            if on_violation == "fail":
                bad = out.rejects.limit(1).collect()
                if bad:
                    raise RejectedRecords(
                        f"{spec.name}: record {bad[0].partition}/{bad[0].offset} "
                        f"rejected ({bad[0].reason})")
            accepted = with_event_date(out.accepted, spec.time_column).hint(
                "rebalance", "event_date")
            batches.write_batch(accepted, target.table_dir, batch_id, ["event_date"], ID_FILTERS)
            batches.write_batch(out.rejects, target.quarantine_dir, batch_id)
            batches.write_batch(out.ledger, target.ledger_dir, batch_id)
        finally:
            classified.unpersist()
            first.unpersist()
            prepared.unpersist()

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # A replayed batch may have all its outputs, and then its records need no second look,
        # except to fail on those that break a rule.
        if on_violation == "fail" or not is_written(batch.sparkSession, batch_id):
            write_outputs(batch, batch_id)
        if after_write is not None:
            after_write(batch_id)

    return write_batch


def start_feed(records: DataFrame, target: FeedTarget, available_now: bool = True,
               processing_time: str | None = None, clock: Callable[[], datetime] = utc_now,
               after_write: Callable[[int], None] | None = None,
               on_violation: str = "quarantine") -> StreamingQuery:
    """Start one feed's ingest over a stream of bus records."""
    spec = target.feed
    stream = records.where(F.col("topic") == F.lit(spec.topic_name))
    w = (stream.writeStream.queryName(f"ingest_{spec.name}")
         .foreachBatch(batch_writer(target, clock, after_write, on_violation))
         .option("checkpointLocation", target.checkpoint_dir))
    if available_now:
        w = w.trigger(availableNow=True)
    elif processing_time:
        w = w.trigger(processingTime=processing_time)
    return w.start()


def start_feeds(records: Callable[[str], DataFrame], targets: list[FeedTarget],
                available_now: bool = True, processing_time: str | None = None,
                clock: Callable[[], datetime] = utc_now,
                after_write: Callable[[str, int], None] | None = None,
                on_violation: str = "quarantine") -> list[StreamingQuery]:
    """Start one streaming query per feed and return them without waiting.

    ``records(topic)`` builds the record stream for one topic: against Kafka,
    ``lambda t: kafka_stream(spark, servers, [t])`` makes each query read only
    its own topic; a file capture holding all topics is filtered per feed.
    Each feed gets its own query (named ``ingest_<feed>``) and checkpoint.
    """
    queries = []
    try:
        for t in targets:
            hook = (lambda bid, name=t.feed.name: after_write(name, bid)) if after_write else None
            queries.append(start_feed(records(t.feed.topic_name), t, available_now,
                                      processing_time, clock=clock,
                                      after_write=hook, on_violation=on_violation))
    except Exception:
        for q in queries:
            q.stop()
        raise
    return queries


def run_feeds(spark: SparkSession, records: Callable[[str], DataFrame],
              targets: list[FeedTarget], available_now: bool = True,
              clock: Callable[[], datetime] = utc_now,
              after_write: Callable[[str, int], None] | None = None,
              on_violation: str = "quarantine", processing_time: str | None = None) -> None:
    """Run the feeds' queries from one entry point until they end.

    With ``available_now`` every query reads what is there and stops; run
    continuously, the call returns when any query ends.  When one query fails,
    all are stopped and the error is raised.
    """
    queries = start_feeds(records, targets, available_now, processing_time, clock, after_write,
                          on_violation)
    try:
        # Other streams of the session, running or ended, do not count.
        going = any if available_now else all
        while going(q.isActive for q in queries) and not any(q.exception() for q in queries):
            time.sleep(0.2)
    finally:
        for q in queries:
            if q.isActive:
                q.stop()
    for q in queries:
        if q.exception() is not None:
            raise RuntimeError(f"streaming query {q.name} failed: {q.exception()}")


def targets_for(stored_root: str, out_root: str, feeds: list[str] | None = None,
                topics: dict[str, str] | None = None) -> list[FeedTarget]:
    """Targets of the named feeds (all five by default); topics default to the names."""
    out = []
    for name in feeds or list(FEEDS):
        spec = FEEDS[name]
        if topics and name in topics:
            spec = spec.with_topic(topics[name])
        out.append(FeedTarget(spec, f"{stored_root.rstrip('/')}/{name}.parquet",
                              f"{out_root.rstrip('/')}/{name}"))
    return out


def index_ids(spark: SparkSession, target: FeedTarget) -> FeedTarget:
    """The target with its stored ids in a table of their own, made to be looked up.

    Micro-batches then need not look through the stored table, however often they
    come. The ids are copied once, without a shuffle; later runs find them there. A
    table in time layout can be looked up as it is and needs no such copy.
    """
    root = f"{target.out_dir}/stored_ids"
    batches.write_batch(spark.read.parquet(target.stored_path).select(target.feed.key), root, 0,
                        options=ID_FILTERS)
    return replace(target, ids_path=batches.committed(spark, root)[0])


def whole_table(spark: SparkSession, target: FeedTarget) -> DataFrame:
    """The feed table as it stands: rows from before the run and all committed batches.

    Every row comes once, also while the ingest goes on or repeats a batch.
    Columns are the stored ones and event_date.
    """
    schema = target.feed.stored_schema.add("event_date", T.DateType())
    pin_result_settings(spark)
    stored = spark.read.parquet(target.stored_path)
    if "event_date" not in stored.columns:
        stored = with_event_date(conform(stored, target.feed.stored_schema),
                                 target.feed.time_column)
    return conform(stored, schema).unionByName(read_batches(spark, target.table_dir, schema))


def appended_rows(spark: SparkSession, target: FeedTarget) -> DataFrame:
    return read_batches(spark, target.table_dir, target.feed.stored_schema)


def rejected_records(spark: SparkSession, target: FeedTarget) -> DataFrame:
    return read_batches(spark, target.quarantine_dir, REJECT_SCHEMA)


def ledger_rows(spark: SparkSession, target: FeedTarget) -> DataFrame:
    return read_batches(spark, target.ledger_dir, LEDGER_SCHEMA)


def field_error_report(spark: SparkSession, targets: list[FeedTarget]) -> DataFrame:
    """Per feed and field: records where a type error turned the field to NULL."""
    parts = [ledger_rows(spark, t).select(F.lit(t.feed.name).alias("feed"),
                                          F.explode("nulled_fields").alias("field"))
             for t in targets]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.groupBy("feed", "field").agg(F.count(F.lit(1)).alias("records"))


def outcome_report(spark: SparkSession, targets: list[FeedTarget]) -> DataFrame:
    """Per feed: records, malformed, accepted and rejects by reason, from the ledgers."""
    parts = []
    for t in targets:
        led = ledger_rows(spark, t)
        parts.append(led.agg(
            F.count(F.lit(1)).alias("records"),
            F.count(F.when(F.col("malformed"), 1)).alias("malformed"),
            F.count(F.when(F.col("outcome") == "accepted", 1)).alias("accepted"),
            *[F.count(F.when(F.col("outcome") == r, 1)).alias(f"rejected_{r}") for r in REASONS],
        ).select(F.lit(t.feed.name).alias("feed"), "*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
