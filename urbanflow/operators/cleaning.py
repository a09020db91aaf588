"""Cleaning of stored feed rows: one spelling per category, readable locations, no NaN.

Every row is kept. Cleaning twice changes nothing more.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..feeds import FeedSpec
from ..functions.location import latitude, longitude

#: The names of each category column. Text that differs from one only in ASCII case and
#: surrounding spaces becomes that name.
CATEGORIES = {
    "weather_condition": ["Sunny", "Rainy", "Cloudy"],
    "type": ["Accident", "Fire", "Flood", "Earthquake"],
    "status": ["Active", "Resolved"],
}
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _clean(field: T.StructField) -> Column:
    value = F.col(field.name)
    if isinstance(field.dataType, T.DoubleType):
        return F.when(~F.isnan(value), value)
    if field.name == "location":
        parts = [F.trim(F.get(F.split(value, ",", 3), i)) for i in (0, 1)]
        return F.when(latitude(value).isNotNull() & longitude(value).isNotNull(),
                      F.concat_ws(",", *parts))
    if field.name in CATEGORIES:
        plain = F.translate(F.trim(value), _UPPER, _UPPER.lower())
        named = [F.when(plain == name.lower(), F.lit(name)) for name in CATEGORIES[field.name]]
        return F.coalesce(*named, value)
    return value


def clean(rows: DataFrame, spec: FeedSpec) -> DataFrame:
    """A feed's stored rows with clean values."""
    return rows.select(*(_clean(f).alias(f.name) for f in spec.stored_schema))


def changes(rows: DataFrame, spec: FeedSpec) -> DataFrame:
    """(feed, id, field, old_value, new_value) of each value that ``clean`` changes."""
    cells = []
    for field in spec.stored_schema:
        old, new = F.col(field.name), _clean(field)
        cells.append(F.when(~old.eqNullSafe(new), F.struct(
            F.lit(field.name).alias("field"), old.cast("string").alias("old_value"),
            new.cast("string").alias("new_value"))))
    changed = F.filter(F.array(*cells), lambda cell: cell.isNotNull())
    return rows.select(F.lit(spec.name).alias("feed"), F.col(spec.key).alias("id"),
                       F.explode(changed).alias("cell")).select("feed", "id", "cell.*")
