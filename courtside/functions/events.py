"""Wire schemas of the tennis and lap events, and JSON decoding and encoding.

Both event kinds travel as UTF-8 JSON objects keyed by their ``event_id``. The
schemas are fixed and all-nullable, so decoding never fails: a field of the
wrong JSON type, or a time that cannot be parsed, becomes null on its own, and
a value that is not valid JSON gives nulls in every field.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Serve event fields in wire order, with their decoded types.
SERVE_WIRE_FIELDS = [
    ("event_id", T.StringType()),
    ("timestamp", T.TimestampType()),
    ("match_id", T.StringType()),
    ("tournament", T.StringType()),
    ("player", T.StringType()),
    ("opponent", T.StringType()),
    ("event_type", T.StringType()),
    ("outcome", T.StringType()),
    # Read as text: senders mix JSON booleans with quoted "true"/"True".
    ("is_first_serve", T.StringType()),
    ("speed_kmh", T.DoubleType()),
    ("court_position", T.StringType()),
    ("set", T.IntegerType()),
    ("game", T.IntegerType()),
    ("ace_count", T.IntegerType()),
]

# point_score is optional and rarely sent; it is decoded for the raw event table only.
SERVE_SCHEMA = T.StructType(
    [T.StructField(name, dtype, True) for name, dtype in SERVE_WIRE_FIELDS]
    + [T.StructField("point_score", T.StringType(), True)]
)

# Lap telemetry fields in wire order, with their decoded types.
LAP_WIRE_FIELDS = [
    ("event_id", T.StringType()),
    ("timestamp", T.TimestampType()),
    ("race_id", T.StringType()),
    ("circuit", T.StringType()),
    ("driver", T.StringType()),
    ("lap", T.IntegerType()),
    ("lap_time_seconds", T.DoubleType()),
    ("speed_kmh", T.DoubleType()),
    ("tyre_temp_celsius", T.DoubleType()),
    ("battery_pct", T.DoubleType()),
    ("gap_to_leader_seconds", T.DoubleType()),
    ("drs_active", T.BooleanType()),
]

LAP_SCHEMA = T.StructType([T.StructField(name, dtype, True) for name, dtype in LAP_WIRE_FIELDS])

SERVE_FIELD_NAMES = [name for name, _ in SERVE_WIRE_FIELDS]
LAP_FIELD_NAMES = [name for name, _ in LAP_WIRE_FIELDS]

# Where ``parse_json`` keeps a text that it could not parse in full.
BROKEN = "_broken"

# ISO-8601 in UTC with microseconds and an explicit +00:00 offset.
ISO_MICROS_PATTERN = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def value_text(value: Column) -> Column:
    """Frame bytes as text, with invalid UTF-8 replaced rather than failing."""
    return F.make_valid_utf8(value.cast("string"))


def parse_json(text: Column, schema: T.StructType) -> Column:
    """Parse JSON text into a struct of ``schema``; bad fields become null, and ``BROKEN`` then holds the text."""
    marked = T.StructType([*schema, T.StructField(BROKEN, T.StringType())])
    return F.from_json(text, marked, {"mode": "PERMISSIVE", "allowNonNumericNumbers": "false", "columnNameOfCorruptRecord": BROKEN})


def times_as_text(schema: T.StructType) -> T.StructType:
    """The schema with times read as text, for ``iso_time`` to parse."""
    return T.StructType([T.StructField(f.name, T.StringType() if f.dataType == T.TimestampType() else f.dataType) for f in schema])


def iso_time(text: Column) -> Column:
    """The instant of an ISO-8601 date and time with offset; anything else, also a time or date alone, is null."""
    return F.when(text.rlike(r"\A\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d:?\d\d)\z"), text.try_cast("timestamp"))


def is_json_object(text: Column, parsed: Column) -> Column:
    """True when the text is one well-formed JSON object: no array, scalar or broken text, and nothing after it.

    ``parsed`` is the text parsed by ``parse_json``.
    """
    # A text that parsed well, and whose only closing brace ends it, needs no second look.
    simple = parsed[BROKEN].isNull() & (F.instr(text, "}") == F.length(F.rtrim(text)))
    # In an array that ends in the text's own hash, that comes second only if nothing else follows the object.
    def second(mark: Column) -> Column:
        return F.get_json_object(F.concat(F.lit("["), text, F.lit(","), mark, F.lit("]")), "$[1]") == mark

    # As an array's element the hash is named once, so it is made only for texts that need the second look.
    alone = F.transform(F.array(F.xxhash64(text).cast("string")), second)[0]
    opened = text.startswith("{") | text.rlike(r"\A\s*+\{")
    return parsed.isNotNull() & opened & (simple | F.coalesce(alone, F.lit(False)))


def only_text(value: Column, text: Column, name: str) -> Column:
    """The value of a text field unless the JSON text has a number, object or array there.

    Parsing reads those as text, too. The JSON text is looked at again only for
    values that may be one.
    """
    kind = F.schema_of_variant(F.from_json(text, T.StructType([T.StructField(name, T.VariantType())]))[name])
    return F.when(~value.rlike(r"\A(?:[\[{]|-?\d[-+.\deE]*\z)") | F.coalesce(kind.isin("STRING", "BOOLEAN"), F.lit(True)), value)


def iso_utc(ts: Column) -> Column:
    """A timestamp as ``yyyy-MM-ddTHH:mm:ss.ffffff+00:00`` in UTC (session zone UTC)."""
    return F.when(ts.isNotNull(), F.concat(F.date_format(ts, ISO_MICROS_PATTERN), F.lit("+00:00")))


def serve_event_json(df_cols: dict[str, Column] | None = None) -> Column:
    """Compact JSON text of the 14 serve wire fields in wire order, nulls kept.

    ``df_cols`` may override the column used for a field; by default each field
    is read from the column of the same name.
    """
    cols = df_cols or {}
    fields = []
    for name, _ in SERVE_WIRE_FIELDS:
        source = cols.get(name, F.col(name))
        if name == "timestamp":
            source = iso_utc(source)
        fields.append(source.alias(name))
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
