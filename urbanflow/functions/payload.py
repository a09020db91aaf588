"""Message payloads: bytes to typed fields and back.

Decoding follows the declared fields of a feed.  A record whose bytes are not a
JSON object, or that has a field of the wrong type, keeps its row: the bad
fields become NULL and the record is flagged as malformed.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..feeds import FeedSpec
from .timefmt import format_event_time

CORRUPT = "_corrupt_record"
# Options that make from_json keep every row and report type errors; the mode
# is passed explicitly so that the corrupt-record column is always filled.
STRICT = {"mode": "PERMISSIVE", "allowSingleQuotes": "false"}
PARSE_OPTIONS = {**STRICT, "columnNameOfCorruptRecord": CORRUPT}
# Options for writing: NULL fields are kept as null.
ENCODE_OPTIONS = {"ignoreNullFields": "false"}


def decode_value(value: Column | str = "value") -> Column:
    """Message bytes as UTF-8 text; invalid bytes become U+FFFD, NULL stays NULL."""
    v = F.col(value) if isinstance(value, str) else value
    return F.make_valid_utf8(v.cast("string"))


_STRING = r'"(?:[^"\\]++|\\.)*+"'
_NUMBER = r"-?(?:[0-9][0-9.eE+-]*+|NaN|Infinity)"
# Texts that the parser also gives for numbers which were written in another way.
_REWRITTEN = r'^"?-?(?:0|NaN|Infinity|[0-9]+[.eE][0-9.eE+-]*)"?$'


def _tagged(text: Column) -> Column:
    """JSON text with an S before each string, and each bare number as a string after an N."""
    strings = F.regexp_replace(text, f'(?s)"({_STRING[1:-1]})"', '"S$1"')
    # Each match goes on where the last one ended, so nothing inside a string is taken.
    return F.regexp_replace(strings, rf'(?s)\G((?:[^"0-9IN-]++|{_STRING})*+)({_NUMBER})', '$1"N$2"')


def _unsure(field: T.StructField, value: Column) -> Column:
    """Whether a field's meaning depends on how its value was written."""
    if isinstance(field.dataType, T.StringType):
        return value.rlike(_REWRITTEN)
    if isinstance(field.dataType, T.TimestampType):
        return value.rlike(f"^{_NUMBER}$")
    if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
        return F.isnan(value) | (F.abs(value) == float("inf"))
    return F.lit(False)


def _fixed(field: T.StructField, value: Column, written: Column) -> Column:
    """A parsed value, or NULL where the JSON value is not of the field's type.

    ``written`` is the value after its tag, or NULL if that does not matter.
    """
    number, raw = written.startswith("N"), F.substring(written, 2, 1 << 30)
    if isinstance(field.dataType, T.StringType):
        return F.when(number, raw).otherwise(value)
    if isinstance(field.dataType, T.TimestampType):
        seconds = (raw.try_cast("decimal(38,6)") * 1_000_000).cast("long")
        return (F.when(value.rlike(r"^\s*[0-9]{4}-[0-9]{2}"), value.try_cast("timestamp"))
                .when(number, F.timestamp_micros(seconds)))
    if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
        # The parser takes quoted NaN and Infinity for numbers; only the bare forms are.
        return F.when(F.coalesce(number, F.lit(True)), value)
    return value


def parse_struct(text: Column, schema: T.StructType) -> Column:
    """Struct of the schema's fields plus the corrupt-record text.

    Text that is anything but one JSON object gives NULL. Times are ISO-8601
    text with a date, or bare numbers of seconds since 1970. A number in a text
    field keeps its text as written.
    """
    raw = T.StructType([
        T.StructField(f.name, T.StringType()) if isinstance(f.dataType, T.TimestampType) else f
        for f in schema.fields] + [T.StructField(CORRUPT, T.StringType())])
    tags = T.StructType([T.StructField(f"S{f.name}", T.StringType()) for f in schema.fields])
    # The text is one value if a mark behind it, which it cannot hold itself, is the second.
    mark = F.xxhash64(text).cast("string")
    values = F.from_json(F.concat(F.lit("["), text, F.lit(","), mark, F.lit("]")),
                         "array<string>", STRICT)
    alone = (F.size(values) == 2) & (F.get(values, F.lit(1)) == mark)
    parsed = F.when(alone, F.from_json(text, raw, PARSE_OPTIONS))

    def once(value: Column, use) -> Column:
        """A one-element array has a value computed once for all its uses."""
        return F.get(F.transform(F.array(value), use), F.lit(0))

    def fix(p: Column, written: Column) -> Column:
        fields, wrong = [], F.lit(False)
        for f in schema.fields:
            value = p.getField(f.name)
            fixed = _fixed(f, value, written.getField(f"S{f.name}"))
            wrong = wrong | (value.isNotNull() & fixed.isNull())
            fields.append(fixed.alias(f.name))
        corrupt = F.coalesce(p.getField(CORRUPT), F.when(wrong, text))
        return F.when(p.isNotNull(), F.struct(*fields, corrupt.alias(CORRUPT)))

    def tagged(p: Column) -> Column:
        unsure = reduce(or_, (F.coalesce(_unsure(f, p.getField(f.name)), F.lit(False))
                              for f in schema.fields))
        return F.when(unsure, F.from_json(_tagged(text), tags, STRICT))

    return once(parsed, lambda p: once(tagged(p), lambda written: fix(p, written)))


def parse_fields(text: Column, spec: FeedSpec) -> Column:
    """The feed's fields, as parse_struct gives them."""
    return parse_struct(text, spec.message_schema)


def malformed_flag(text: Column, parsed: Column) -> Column:
    """True for NULL or blank text, anything but one JSON object, or a mistyped field."""
    return (
        text.isNull()
        | (F.trim(text) == "")
        | parsed.isNull()
        | parsed.getField(CORRUPT).isNotNull()
    )


def parse_payload(df: DataFrame, spec: FeedSpec, value: str = "value",
                  keep: tuple[str, ...] = ()) -> DataFrame:
    """Decode ``value`` and lift the feed's fields to columns, with ``malformed``."""
    text = decode_value(value)
    parsed = df.select(*[F.col(c) for c in keep], text.alias("_text"))
    parsed = parsed.withColumn("_p", parse_fields(F.col("_text"), spec))
    fields = [F.col("_p").getField(c.name).alias(c.name) for c in spec.columns]
    return parsed.select(
        *[F.col(c) for c in keep], *fields,
        malformed_flag(F.col("_text"), F.col("_p")).alias("malformed"),
        F.col("_text").alias("value_text"),
    )


def encode_value(spec: FeedSpec) -> Column:
    """UTF-8 JSON bytes of the feed's declared fields (the ingest stamp excluded).

    Times are written as ISO-8601 text without offset, with microseconds only
    when they are not zero; NULL fields are written as null and NaN as a bare
    NaN.  Spark's JSON writer quotes NaN, so NaN fields are written as null
    and that one token is then replaced; a key followed by ``:null`` cannot
    occur inside a JSON string, where quotes are escaped.
    """
    return encode_columns(spec, {c.name: F.col(c.name) for c in spec.columns})


def encode_columns(spec: FeedSpec, values: dict[str, Column]) -> Column:
    """What encode_value gives, with the fields' values taken from given columns."""
    fields, nan_fields = [], []
    for c in spec.columns:
        col = values[c.name]
        if isinstance(c.dtype, T.TimestampType):
            col = format_event_time(col)
        elif isinstance(c.dtype, (T.DoubleType, T.FloatType)):
            nan_fields.append(c.name)
            col = F.when(~F.isnan(col), col)
        fields.append(col.alias(c.name))
    text = F.to_json(F.struct(*fields), ENCODE_OPTIONS)
    for name in nan_fields:
        token = f'"{name}":null'
        text = F.when(F.isnan(values[name]),
                      F.replace(text, F.lit(token), F.lit(f'"{name}":NaN'))).otherwise(text)
    return text.cast("binary")


def encode_messages(df: DataFrame, spec: FeedSpec, topic: str | None = None) -> DataFrame:
    """One bus message per row: ``topic`` and ``value``; the message key stays empty."""
    return df.select(F.lit(topic or spec.topic_name).alias("topic"), encode_value(spec).alias("value"))
