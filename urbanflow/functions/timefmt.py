"""Event-time text in the producer's ISO-8601 form."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F


def instant(at: datetime | str) -> Column:
    """A fixed time; one without a zone is UTC, wherever the job is started."""
    if isinstance(at, datetime) and at.tzinfo is None:
        at = at.replace(tzinfo=timezone.utc)
    return F.lit(at).cast("timestamp")


def format_event_time(ts: Column | str) -> Column:
    """``YYYY-MM-DDTHH:MM:SS`` plus ``.ffffff`` only when microseconds are not zero.

    No offset is written; the session time zone must be UTC.
    """
    t = F.col(ts) if isinstance(ts, str) else ts
    whole = F.date_format(t, "yyyy-MM-dd'T'HH:mm:ss")
    micros = F.unix_micros(t) - F.unix_seconds(t) * F.lit(1_000_000)
    # unix_seconds truncates toward zero; before 1970 the remainder is negative.
    micros = F.when(micros < 0, micros + F.lit(1_000_000)).otherwise(micros)
    return F.when(micros == 0, whole).otherwise(
        F.concat(whole, F.lit("."), F.lpad(micros.cast("string"), 6, "0")))
