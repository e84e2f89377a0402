"""JSON message codecs.

Messages are UTF-8 JSON. Decoding is permissive and schema-driven: a value that
is not one JSON object and nothing else gives nulls, a field of the wrong type
gives a null field, and unknown keys are ignored. A timestamp is an ISO-8601 date
and time, in any offset, read as a UTC instant; anything else is null, and so is an
infinite number. Encoded timestamps are UTC with milliseconds and ``Z``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import ArrayType, DataType, DoubleType, LongType, StringType, StructField, StructType, TimestampType

# A date and a time of day with an optional offset.
ISO_DATE_TIME = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}(:?\d{2})?)?$"

# Options for reading JSON bodies: instants in any offset become UTC.
DECODE_OPTIONS = {"timeZone": "UTC", "mode": "PERMISSIVE"}
# Options for writing JSON bodies: ISO-8601 UTC with milliseconds and Z.
ENCODE_OPTIONS = {"timeZone": "UTC", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"}


def message_text(value: Column | str = "value") -> Column:
    """The message value as text (a binary Kafka value is UTF-8)."""
    c = F.col(value) if isinstance(value, str) else value
    return c.cast("string")


def _closed(text: Column, before: str = "", after: str = "") -> Column:
    """JSON of an array that holds the value of `text` and then, between `before` and `after`, a checksum of it.

    A parser stops at the end of the first value. Only if `text` is one whole value does the
    array end where it should, with the checksum second."""
    return F.concat(F.lit("["), text, F.lit(f",{before}"), F.xxhash64(text).cast("string"), F.lit(f"{after}]"))


def _ends_with_first_object(text: Column) -> Column:
    """Whether nothing can follow the first object in JSON text, since no other brace closes before its end."""
    return text.startswith("{") & (F.instr(text, "}") == F.length(text))


def parse_value(text: Column) -> Column:
    """The variant of JSON text that is one value and nothing else, or null."""
    whole = lambda v: F.try_variant_get(v, "$[1]", "bigint") == F.xxhash64(text)
    parsed = F.array(F.try_parse_json(_closed(text)))
    other = F.transform(parsed, lambda v: F.when(whole(v), F.try_variant_get(v, "$[0]", "variant")))[0]
    return F.when(_ends_with_first_object(text), F.try_parse_json(text)).otherwise(other)


def decode_objects(text: Column, schema: StructType) -> Column:
    """An array of one struct, parsed from JSON text with a declared schema; the struct or all its fields are null unless
    the text is one object. It has one more field, ``_checksum``, which is null."""
    one = StructType([*schema.fields, StructField("_checksum", LongType())])
    parsed = F.array(F.from_json(_closed(text, '{"_checksum":', "}"), ArrayType(one), DECODE_OPTIONS))
    whole = F.transform(parsed, lambda a: F.when((F.size(a) == 2) & (F.get(a, F.lit(1))["_checksum"] == F.xxhash64(text)), a[0]))
    return F.when(_ends_with_first_object(text), F.array(F.from_json(text, one, DECODE_OPTIONS))).otherwise(whole)


def _instant(text: Column) -> Column:
    """The instant that ISO-8601 text names, in UTC where it has no offset."""
    offset = text.rlike(r"[+-]\d{2}(:?\d{2})?$") & text.contains(":")
    whole = F.when(text.endswith("Z") | offset, text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(ISO_DATE_TIME), whole.try_cast("timestamp"))


def _checked(value: Column, kind: DataType) -> Column:
    """A decoded value with its text turned into an instant and infinite numbers into null."""
    if isinstance(kind, TimestampType):
        return _instant(value)
    if isinstance(kind, DoubleType):
        return F.when(F.abs(value) != F.lit(float("inf")), value)
    if isinstance(kind, ArrayType) and isinstance(kind.elementType, StructType):
        fields = kind.elementType.fields
        return F.transform(
            value, lambda e: F.when(e.isNotNull(), F.struct(*[_checked(e[f.name], f.dataType).alias(f.name) for f in fields]))
        )
    return value


def encode_json(*cols: Column | str) -> Column:
    """JSON text of a struct of the given columns, in the given field order."""
    return F.to_json(F.struct(*cols), ENCODE_OPTIONS)


def with_decoded(df: DataFrame, keep: list, text: Column, schema: str) -> DataFrame:
    """``keep`` columns plus the fields of ``text`` parsed with ``schema``.

    The parse is a one-row generator, so it runs once per record: referring to
    the fields of a ``from_json`` column in several filters and projections would
    otherwise let the optimizer repeat the parse in each of them."""
    fields = StructType.fromDDL(schema).fields
    raw = StructType()
    for f in fields:
        raw.add(f"_{f.name}", StringType() if isinstance(f.dataType, TimestampType) else f.dataType)
    source = StructType([type(f)(r.name[1:], r.dataType) for f, r in zip(fields, raw.fields)])
    parsed = F.inline(decode_objects(text, source).cast(ArrayType(raw.add("_checksum", LongType()))))
    kept = df.select(*keep).columns
    # The parse comes first, so that it sees the columns of `df` and no alias in `keep`.
    return df.select(parsed, *keep).select(*kept, *[_checked(F.col(f"_{f.name}"), f.dataType).alias(f.name) for f in fields])
