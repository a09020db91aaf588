"""Clean copies of the stored feed tables, with a record of what they change."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from ..feeds import FEEDS
from ..functions.location import DECIMAL_PATTERN
from ..operators.cleaning import CATEGORIES, changes, clean
from ..session import new_run_dir
from ..sources.tables import read_feed, table_path


def clean_feeds(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Write clean copies of the five feed tables to a new folder; returns every changed value."""
    out = out_root or new_run_dir(spark, "clean")
    found = []
    for spec in FEEDS.values():
        rows = read_feed(spark, root, spec)
        clean(rows, spec).write.parquet(table_path(out, spec.name))
        found.append(changes(rows, spec))
    return reduce(DataFrame.unionByName, found)


def _changed(feed: str, field: str, new: str, old: str | None = None) -> str:
    return f"""
SELECT '{feed}' AS feed, id, '{field}' AS field, {old or field} AS old_value,
       CAST(new AS VARCHAR) AS new_value
FROM (SELECT *, {new} AS new FROM {feed}) AS rows WHERE {field} IS DISTINCT FROM new"""


def _named(field: str) -> str:
    names = " ".join(f"WHEN '{name.lower()}' THEN '{name}'" for name in CATEGORIES[field])
    ascii_lower = (f"translate(trim({field}), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', "
                   "'abcdefghijklmnopqrstuvwxyz')")
    return f"CASE {ascii_lower} {names} ELSE {field} END"


_PARTS = [f"trim(split_part(location, ',', {part}))" for part in (1, 2)]
_DECIMAL = DECIMAL_PATTERN.replace(r"\z", "$")
_LOCATION = (f"CASE WHEN {' AND '.join(f'''regexp_full_match({p}, '{_DECIMAL}')''' for p in _PARTS)} "
             f"THEN {_PARTS[0]} || ',' || {_PARTS[1]} END")

CLEAN_FEEDS_SQL = "\nUNION ALL".join(
    [_changed(feed, "location", _LOCATION)
     for feed in ("vehicle_data", "traffic_data", "weather_data", "emergency_data")]
    + [_changed(feed, field, _named(field)) for feed, field in (
        ("weather_data", "weather_condition"), ("emergency_data", "type"),
        ("emergency_data", "status"))]
    + [_changed(feed, field, f"CASE WHEN NOT isnan({field}) THEN {field} END", "'NaN'")
       for feed, field in (
        ("vehicle_data", "speed"), ("gps_data", "speed"), ("weather_data", "temperature"),
        ("weather_data", "precipitation"), ("weather_data", "wind_speed"),
        ("weather_data", "air_quality_index"))])
