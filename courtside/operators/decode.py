"""Decoding broker frames into typed events.

A frame carries ``key, value, topic, partition, offset, timestamp`` as a broker
delivers them. Decoding keeps the frame coordinates (partition and offset) so
every event can be traced back to the message it came from, and keeps every
frame, repeated deliveries included: deciding what a copy is belongs to the
consumer of the events, not to the decoder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtside.functions.events import (
    LAP_FIELD_NAMES,
    LAP_SCHEMA,
    SERVE_FIELD_NAMES,
    SERVE_SCHEMA,
    is_json_object,
    iso_time,
    only_text,
    parse_json,
    times_as_text,
    value_text,
)

FRAME_COORDINATES = ["partition", "offset"]


def _parse_once(frames: DataFrame, schema, keep_value: bool) -> DataFrame:
    """Frame coordinates and the parsed event fields, each value parsed exactly once.

    The parse sits inside a generator (``inline`` of a one-element array), so
    the optimizer cannot copy it into pushed-down filters, which would parse
    the same JSON again for every predicate on an event field.
    """
    staged = frames.select(*FRAME_COORDINATES, value_text(F.col("value")).alias("value_text"))
    parsed = staged.select(*FRAME_COORDINATES, _once(parse_json(F.col("value_text"), times_as_text(schema)).alias("parsed")))
    whole = F.when(is_json_object(F.col("value_text"), F.col("parsed")), F.col("parsed"))
    objects = parsed.select(*FRAME_COORDINATES, _once(whole.alias("e")))

    def field(f: T.StructField):
        value = F.col("e")[f.name]
        if f.dataType == T.TimestampType():
            value = iso_time(value)
        elif f.dataType == T.StringType():
            value = only_text(value, F.col("value_text"), f.name)
        return value.alias(f.name)

    extra = [F.col("value_text"), F.col("e").isNotNull().alias("is_object")] if keep_value else []
    return objects.select(*FRAME_COORDINATES, *map(field, schema), *extra)


def _once(column: Column) -> Column:
    """The column and the text that it comes from, by a generator."""
    return F.inline(F.array(F.struct(column, F.col("value_text"))))


def decode_serve_frames(frames: DataFrame, keep_point_score: bool = False, keep_value: bool = False) -> DataFrame:
    """Tennis frames to typed serve events (serve decoding).

    Output: ``partition, offset`` and the 14 wire fields under their wire names.
    ``keep_point_score`` adds the optional ``point_score`` text field;
    ``keep_value`` adds ``value_text`` and ``is_object`` for validation.
    """
    decoded = _parse_once(frames, SERVE_SCHEMA, keep_value)
    fields = list(SERVE_FIELD_NAMES) + (["point_score"] if keep_point_score else [])
    extra = ["value_text", "is_object"] if keep_value else []
    return decoded.select(*FRAME_COORDINATES, *fields, *extra)


def decode_lap_frames(frames: DataFrame, keep_value: bool = False) -> DataFrame:
    """Race telemetry frames to typed lap events (lap decoding).

    ``drs_active`` is a JSON boolean only: the text ``"false"`` decodes to null.
    """
    decoded = _parse_once(frames, LAP_SCHEMA, keep_value)
    extra = ["value_text", "is_object"] if keep_value else []
    return decoded.select(*FRAME_COORDINATES, *LAP_FIELD_NAMES, *extra)
