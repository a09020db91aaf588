"""Ingest rules for one feed, applied to one batch of bus records.

A record is identified by (topic, partition, offset); identical copies count
once.  Records are parsed against the feed's declared fields and checked in
this order, the first failed rule giving the reject reason:

``null_id``      the id is NULL ('' is a valid id);
``too_long``     a bounded text field is longer than its limit once trailing
                 spaces are dropped (otherwise spaces beyond the limit are cut);
``stored_id``    the id is already in the feed table from before the run;
``repeated_id``  another record with the same id is kept: the one with the
                 smallest (partition, offset), or one appended by an earlier
                 batch of this run.

Accepted records become rows of the feed table, stamped with one
``processed_at`` per batch.  Every record also gets a ledger row: its outcome,
whether it was malformed and which fields a type error turned to NULL.
Quality reports and cross-batch duplicate checks read the ledger.

Lookups into large tables (stored ids, earlier ledgers) carry filters made from
the batch's own keys, so that files without them are skipped.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..feeds import FeedSpec
from ..functions.payload import CORRUPT, STRICT, decode_value, malformed_flag, parse_fields
from ..operators.quality import (check_lengths, first_rows, require_key, seen_records,
                                 stamp_processed_at, unique_key)

RECORD_KEY = ["topic", "partition", "offset"]
REASONS = ["null_id", "too_long", "stored_id", "repeated_id"]


@dataclass
class BatchResult:
    """The three outputs of one batch: table rows, rejects and the ledger."""

    accepted: DataFrame  # declared columns + processed_at
    rejects: DataFrame   # topic, partition, offset, reason, value
    ledger: DataFrame    # record key, id, outcome, malformed, typed_error, nulled_fields


def distinct_records(batch: DataFrame, topic: str) -> DataFrame:
    """One row per record of ``topic``; identical copies collapse."""
    return batch.where(F.col("topic") == F.lit(topic)).dropDuplicates(RECORD_KEY)


def _as_text(spec: FeedSpec) -> T.StructType:
    return T.StructType([T.StructField(c.name, T.StringType()) for c in spec.columns])


def parse_records(records: DataFrame, spec: FeedSpec) -> DataFrame:
    """Records with their text, the feed's fields, the malformed flag and type errors.

    ``nulled_fields`` lists the fields present with a value that the declared
    type could not hold: the value reads as text but not as its type.  That
    second, all-text parse runs only for records that had a type error.
    """
    text = decode_value("value")
    d = records.select(*RECORD_KEY, text.alias("value_text"))
    d = d.withColumn("_p", parse_fields(F.col("value_text"), spec))
    typed_error = F.col("_p").getField(CORRUPT).isNotNull()
    d = d.withColumn("_t", F.when(typed_error, F.from_json(
        "value_text", _as_text(spec), STRICT)))
    nulled = F.filter(
        F.array(*[F.when(F.col(f"_p.{c.name}").isNull() & F.col("_t").getField(c.name).isNotNull(),
                         F.lit(c.name)) for c in spec.columns]),
        lambda x: x.isNotNull())
    return d.select(
        *RECORD_KEY, "value_text",
        *[F.col("_p").getField(c.name).alias(c.name) for c in spec.columns],
        malformed_flag(F.col("value_text"), F.col("_p")).alias("malformed"),
        F.col("_p").getField(CORRUPT).isNotNull().alias("_typed_error"),
        nulled.alias("nulled_fields"),
    )


def prepare(batch: DataFrame, spec: FeedSpec, earlier_ledger: DataFrame | None = None
            ) -> DataFrame:
    """Distinct, parsed records of the batch with the key and length rules evaluated.

    Records already in ``earlier_ledger`` (copies delivered in an earlier
    batch) are left out: each record is judged once.
    """
    records = distinct_records(batch, spec.topic_name)
    if earlier_ledger is not None:
        records = records.join(seen_records(earlier_ledger, records), RECORD_KEY, "left_anti")
    parsed = require_key(parse_records(records, spec), spec.key)
    return check_lengths(parsed, spec)


def _eligible() -> Column:
    return ~F.col("_null_id") & ~F.col("_too_long")


def first_records(prepared: DataFrame, key: str = "id") -> DataFrame:
    """Each id that may be appended, with the partition and offset of its first record."""
    return first_rows(prepared, _eligible(), ["partition", "offset"], key)


def classify(prepared: DataFrame, stored: DataFrame, appended: DataFrame | None = None,
             key: str = "id", first: DataFrame | None = None) -> DataFrame:
    """Every prepared record with ``reason`` (NULL for accepted records).

    ``stored`` holds the feed table as it was before the run and ``appended``
    the rows earlier batches of this run added.  ``prepared`` and ``first`` (its
    ``first_records``, made here if not given) are read several times, so
    callers should persist them.
    """
    d = unique_key(prepared, _eligible(), stored, ["partition", "offset"], key, appended, first)
    reason = (F.when(F.col("_null_id"), F.lit("null_id"))
              .when(F.col("_too_long"), F.lit("too_long"))
              .when(F.col("_stored"), F.lit("stored_id"))
              .when(F.col("_repeated"), F.lit("repeated_id")))
    return d.withColumn("reason", reason)


def split_outcomes(classified: DataFrame, spec: FeedSpec, processed_at) -> BatchResult:
    """Table rows, rejects and ledger of a classified batch."""
    ok = classified.where(F.col("reason").isNull())
    accepted = stamp_processed_at(ok.select(*spec.field_names), processed_at,
                                  spec.stamp_column)
    rejects = classified.where(F.col("reason").isNotNull()).select(
        *RECORD_KEY, "reason", F.col("value_text").alias("value"))
    ledger = classified.select(
        *RECORD_KEY, "id",
        F.coalesce(F.col("reason"), F.lit("accepted")).alias("outcome"),
        "malformed", F.col("_typed_error").alias("typed_error"), "nulled_fields")
    return BatchResult(accepted, rejects, ledger)
