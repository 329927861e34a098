"""Raw event and lap tables: archiving, ingest, replay and reads.

A frame is identified by its (partition, offset). Reading a topic twice, or a
retried write, repeats identical frames; those are stored once. A message the
broker redelivered has a new offset and is a new frame, so it is stored again,
as the raw tables keep what was received.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.operators.conform import (
    lap_is_valid,
    rejected_laps,
    rejected_serves,
    serve_is_valid,
    shape_lap_rows,
    shape_serve_rows,
)
from courtside.operators.running import number_in_order

FRAME_ID = ("partition", "offset")

REPLAY_COLUMNS = [
    "position",
    "time",
    "event_id",
    "player",
    "opponent",
    "event_type",
    "outcome",
    "is_first_serve",
    "speed_kmh",
    "set_num",
    "game_num",
    "ace_count",
]

LAP_READ_COLUMNS = [
    "lap_time_seconds",
    "speed_kmh",
    "tyre_temp_celsius",
    "battery_pct",
    "gap_to_leader_sec",
    "drs_active",
]


def archived_serves(decoded: DataFrame, keep_frame: bool = False) -> DataFrame:
    """Valid serve frames, one per (partition, offset), in the raw tennis event table's shape.

    ``decoded`` comes from ``decode_serve_frames(..., keep_point_score=True, keep_value=True)``;
    ``keep_frame`` keeps ``partition`` and ``offset``.
    """
    valid = decoded.filter(serve_is_valid()).dropDuplicates(list(FRAME_ID))
    return shape_serve_rows(valid, FRAME_ID if keep_frame else ())


def quarantined_serves(decoded: DataFrame) -> DataFrame:
    """Refused serve frames with every failed rule, one per (partition, offset)."""
    return rejected_serves(decoded).dropDuplicates(list(FRAME_ID))


def ingested_laps(decoded: DataFrame, keep_frame: bool = False) -> DataFrame:
    """Valid lap frames, one per (partition, offset), in the lap telemetry table's shape."""
    valid = decoded.filter(lap_is_valid()).dropDuplicates(list(FRAME_ID))
    return shape_lap_rows(valid, FRAME_ID if keep_frame else ())


def quarantined_laps(decoded: DataFrame) -> DataFrame:
    """Refused lap frames with every failed rule, one per (partition, offset)."""
    return rejected_laps(decoded).dropDuplicates(list(FRAME_ID))


def match_replay(archived: DataFrame, match: str) -> DataFrame:
    """One match's stored events in play order, numbered from 1.

    ``archived`` holds archived serves with frame coordinates. The numbering is
    range-partitioned, so even the longest match is replayed by many tasks.
    """
    rows = archived.filter(F.col("match_id") == F.lit(match))
    numbered = number_in_order(rows, ["time", "event_id", "partition", "offset"])
    return numbered.select(*REPLAY_COLUMNS)


def driver_laps(laps: DataFrame, driver: str) -> DataFrame:
    """One driver's stored laps, newest first, numbered from 1."""
    rows = laps.filter(F.col("driver") == F.lit(driver)).withColumn("_t", -F.unix_micros("time"))
    numbered = number_in_order(rows, ["_t", "event_id", "partition", "offset"])
    return numbered.select(
        "position", "time", "event_id", "race_id", "circuit", "lap", *LAP_READ_COLUMNS
    )


def race_laps(laps: DataFrame, race: str) -> DataFrame:
    """One race's stored laps in lap order, numbered from 1."""
    rows = laps.filter(F.col("race_id") == F.lit(race))
    numbered = number_in_order(rows, ["lap", "time", "driver", "event_id", "partition", "offset"])
    return numbered.select("position", "lap", "time", "driver", "event_id", *LAP_READ_COLUMNS)
