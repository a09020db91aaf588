"""Row rules of a keyed, length-limited store, as DataFrame operators.

A relational store enforces a non-NULL primary key, character limits and a
default insert time.  Parquet tables enforce none of these, so the rules run
as operators before rows are appended:

``require_key``       flags rows whose key is NULL (an empty string is a key);
``check_lengths``     flags text longer than its limit once trailing spaces
                      are dropped, and cuts spaces beyond the limit otherwise;
``unique_key``        flags keys already stored, and all but the first of
                      rows sharing a key (first by a given order);
``stamp_processed_at`` adds the insert time, one value per batch.

Each flagging operator adds a boolean column, so callers decide whether a
flagged row is quarantined or stops the job.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..feeds import FeedSpec
from ..functions.timefmt import instant

# Up to this many ids (at most 100 characters each) are looked up by a filter that
# names them; above it, by a join.
NAMED_IDS_LIMIT = 50_000


def _literal(text: str) -> str:
    """Any text as an SQL literal; $ is escaped, since SQL text may refer to settings."""
    for char, escaped in (("\\", r"\\"), ("'", r"\'"), ("$", r"\u0024")):
        text = text.replace(char, escaped)
    return f"'{text}'"


def ids_to_name(ids: DataFrame) -> list[str]:
    """The ids of a table; of one with more than NAMED_IDS_LIMIT, one more than that."""
    return [row[0] for row in ids.limit(NAMED_IDS_LIMIT + 1).collect()]


def with_ids(stored: DataFrame, ids: DataFrame, key: str = "id",
             named: list[str] | None = None) -> DataFrame:
    """Keys of ``stored`` that occur in ``ids``, a table of distinct non-NULL keys.

    A filter that names the ids reaches the Parquet files: row groups whose
    statistics or Bloom filters rule all of them out are not read.  ``named`` is
    what ``ids_to_name`` gives for the ids, if it is known already.
    """
    if named is None:
        named = ids_to_name(ids)
    if len(named) > NAMED_IDS_LIMIT:
        return stored.select(key).join(ids, key, "left_semi")
    found = F.expr(f"`{key}` IN ({','.join(map(_literal, named))})") if named else F.lit(False)
    return stored.select(key).where(found)


def seen_records(earlier: DataFrame, records: DataFrame) -> DataFrame:
    """Records (topic, partition, offset) of ``records`` that occur in ``earlier``.

    Offsets mostly rise from batch to batch, so the range of the new ones rules
    out the files of nearly all earlier batches by their statistics.
    """
    keys = ["topic", "partition", "offset"]
    low, high = records.agg(F.min("offset"), F.max("offset")).first()
    near = earlier.select(*keys).where(F.col("offset").between(low, high))
    return near.join(records.select(*keys), keys, "left_semi").distinct()


def require_key(df: DataFrame, key: str = "id", flag: str = "_null_id") -> DataFrame:
    return df.withColumn(flag, F.col(key).isNull())


def length_rules(spec: FeedSpec) -> tuple[Column, list[Column]]:
    """(any field too long, the fields with spaces beyond their limit cut)."""
    too_long = F.lit(False)
    fixed = []
    for c in spec.columns:
        col = F.col(c.name)
        if c.max_chars is None:
            fixed.append(col.alias(c.name))
            continue
        over = F.length(F.rtrim(col)) > F.lit(c.max_chars)
        too_long = too_long | F.coalesce(over, F.lit(False))
        fixed.append(F.when(F.length(col) > F.lit(c.max_chars),
                            F.substring(col, 1, c.max_chars)).otherwise(col).alias(c.name))
    return too_long, fixed


def check_lengths(df: DataFrame, spec: FeedSpec, flag: str = "_too_long") -> DataFrame:
    """Flag over-long text and cut trailing spaces beyond each limit."""
    too_long, fixed = length_rules(spec)
    names = set(spec.field_names)
    others = [F.col(c) for c in df.columns if c not in names]
    return df.select(*others, *fixed, too_long.alias(flag))


def first_rows(df: DataFrame, eligible: Column, order: Sequence[str], key: str = "id"
               ) -> DataFrame:
    """Each key of the eligible rows once, with the smallest ``order`` among its rows."""
    return (df.where(eligible).groupBy(key).agg(F.min(F.struct(*order)).alias("_m"))
            .select(key, *[F.col(f"_m.{c}").alias(c) for c in order]))


def unique_key(df: DataFrame, eligible: Column, stored_keys: DataFrame,
               order: Sequence[str], key: str = "id", earlier_keys: DataFrame | None = None,
               first: DataFrame | None = None) -> DataFrame:
    """Flag ``_stored`` (key already stored) and ``_repeated`` (not the first of its key).

    Only rows where ``eligible`` holds take part.  The first row of a key is
    the smallest by ``order`` among eligible rows whose key is not stored; a
    key appended by an earlier batch (``earlier_keys``) makes every row of it
    repeated.  What is known of each key is put together first, so that the
    rows themselves are joined once.  While the keys are few enough to be named,
    they are sent to the rows, which then stay where they are, however common a
    key is.  ``first`` is what ``first_rows`` gives for the same arguments; it is
    read several times, so callers may pass it persisted.
    """
    if first is None:
        first = first_rows(df, eligible, order, key)
    ids = first.select(key)
    named = ids_to_name(ids)

    def found_in(keys: DataFrame, flag: str) -> DataFrame:
        return with_ids(keys, ids, key, named).distinct().withColumn(flag, F.lit(True))

    known = first.select(key, *[F.col(c).alias(f"_first_{c}") for c in order])
    known = known.join(found_in(stored_keys, "_hit"), key, "left")
    # All rows of a stored key are flagged as such, so its first row needs no exception.
    is_first = reduce(and_, (F.col(c) == F.col(f"_first_{c}") for c in order))
    repeated = ~F.coalesce(is_first, F.lit(False))
    if earlier_keys is not None:
        known = known.join(found_in(earlier_keys, "_seen"), key, "left")
        repeated = repeated | F.col("_seen").isNotNull()
    if len(named) <= NAMED_IDS_LIMIT:
        known = F.broadcast(known)
    d = df.withColumn("_eligible", eligible).join(known, key, "left")
    d = d.withColumn("_stored", F.col("_eligible") & F.col("_hit").isNotNull())
    d = d.withColumn("_repeated", F.col("_eligible") & ~F.col("_stored") & repeated)
    return d.drop("_hit", "_seen", "_eligible", *[f"_first_{c}" for c in order])


def stamp_processed_at(df: DataFrame, at: datetime, column: str = "processed_at") -> DataFrame:
    """The insert time as one literal for the whole batch."""
    return df.withColumn(column, instant(at))
