"""Applying the stored tables' rules to decoded rows, and encoding events back to messages.

Each stored table has names, types and NOT NULL and UUID rules. ``conform_*``
shapes decoded rows into the table's columns and keeps the valid ones;
``rejected_*`` lists the others with every failed rule, for a quarantine table.
Validity is one boolean expression, so the two outputs always partition the
input: each frame lands in exactly one of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtside.functions.events import serve_event_json

# 8-4-4-4-12 hexadecimal digits, either case.
UUID_PATTERN = r"\A[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\z"

# Defaults the commentary table declares for columns a writer leaves out.
DEFAULT_MODEL_NAME = "llama3.2"
DEFAULT_RAG_DOCS_USED = 3

# Columns of the commentary table, in table order.
COMMENTARY_SCHEMA = T.StructType(
    [
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("event_id", T.StringType()),
        T.StructField("commentary_text", T.StringType()),
        T.StructField("latency_ms", T.IntegerType()),
        T.StructField("model_name", T.StringType()),
        T.StructField("rag_docs_used", T.ShortType()),
    ]
)

# Columns of the raw tennis event table, in table order.
TENNIS_EVENT_COLUMNS = [
    "time",
    "event_id",
    "match_id",
    "tournament",
    "player",
    "opponent",
    "event_type",
    "outcome",
    "is_first_serve",
    "speed_kmh",
    "court_position",
    "set_num",
    "game_num",
    "point_score",
    "ace_count",
]

# Columns of the lap telemetry table, in table order.
LAP_TABLE_COLUMNS = [
    "time",
    "event_id",
    "race_id",
    "circuit",
    "driver",
    "lap",
    "lap_time_seconds",
    "speed_kmh",
    "tyre_temp_celsius",
    "battery_pct",
    "gap_to_leader_sec",
    "drs_active",
]

# Rules of the raw tennis event table: (reason, failing condition).
_SERVE_FIELD_RULES = [
    ("bad_event_id", lambda: ~F.coalesce(F.col("event_id").rlike(UUID_PATTERN), F.lit(False))),
    ("null_event_type", lambda: F.col("event_type").isNull()),
    ("null_match_id", lambda: F.col("match_id").isNull()),
    ("null_opponent", lambda: F.col("opponent").isNull()),
    ("null_player", lambda: F.col("player").isNull()),
    ("null_time", lambda: F.col("timestamp").isNull()),
    ("null_tournament", lambda: F.col("tournament").isNull()),
]


def is_uuid(c: Column) -> Column:
    return F.coalesce(c.rlike(UUID_PATTERN), F.lit(False))


def text_to_boolean(c: Column) -> Column:
    """Exact text ``true`` or ``false`` to a boolean; anything else is null."""
    return F.when(c == F.lit("true"), F.lit(True)).when(c == F.lit("false"), F.lit(False))


def serve_failures() -> Column:
    """Sorted failed-rule names of a decoded serve row (needs ``is_object``)."""
    reasons = [F.when(cond(), F.lit(name)) for name, cond in _SERVE_FIELD_RULES]
    field_reasons = F.array_sort(F.array_compact(F.array(*reasons)))
    return F.when(~F.col("is_object"), F.array(F.lit("invalid_json"))).otherwise(field_reasons)


def serve_is_valid() -> Column:
    checks = [F.col("is_object"), is_uuid(F.col("event_id")), F.col("timestamp").isNotNull()]
    checks += [F.col(c).isNotNull() for c in ("match_id", "tournament", "player", "opponent", "event_type")]
    valid = checks[0]
    for c in checks[1:]:
        valid = valid & c
    return valid


def shape_serve_rows(decoded: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Decoded serves under the raw tennis event table's names and types (plus ``keep`` columns)."""
    return decoded.select(
        *keep,
        F.col("timestamp").alias("time"),
        "event_id",
        "match_id",
        "tournament",
        "player",
        "opponent",
        "event_type",
        "outcome",
        text_to_boolean(F.col("is_first_serve")).alias("is_first_serve"),
        "speed_kmh",
        "court_position",
        F.col("set").try_cast("smallint").alias("set_num"),
        F.col("game").try_cast("smallint").alias("game_num"),
        "point_score",
        "ace_count",
    )


def conform_serves(decoded: DataFrame) -> DataFrame:
    """Valid serve rows shaped as the raw tennis event table (repeated frames kept).

    ``decoded`` comes from ``decode_serve_frames(..., keep_point_score=True, keep_value=True)``.
    """
    return shape_serve_rows(decoded.filter(serve_is_valid()))


def rejected_serves(decoded: DataFrame) -> DataFrame:
    """Frames the raw tennis event table would refuse, with every failed rule."""
    return decoded.filter(~serve_is_valid()).select(
        "partition", "offset", "value_text", serve_failures().alias("reasons")
    )


def lap_is_valid() -> Column:
    valid = F.col("is_object") & is_uuid(F.col("event_id"))
    for c in ("timestamp", "race_id", "circuit", "driver", "lap"):
        valid = valid & F.col(c).isNotNull()
    return valid


def lap_failures() -> Column:
    rules = [
        ("bad_event_id", ~is_uuid(F.col("event_id"))),
        ("null_circuit", F.col("circuit").isNull()),
        ("null_driver", F.col("driver").isNull()),
        ("null_lap", F.col("lap").isNull()),
        ("null_race_id", F.col("race_id").isNull()),
        ("null_time", F.col("timestamp").isNull()),
    ]
    field_reasons = F.array_sort(F.array_compact(F.array(*[F.when(cond, F.lit(n)) for n, cond in rules])))
    return F.when(~F.col("is_object"), F.array(F.lit("invalid_json"))).otherwise(field_reasons)


def shape_lap_rows(decoded: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Decoded laps under the lap telemetry table's names (plus ``keep`` columns)."""
    return decoded.select(
        *keep,
        F.col("timestamp").alias("time"),
        "event_id",
        "race_id",
        "circuit",
        "driver",
        "lap",
        "lap_time_seconds",
        "speed_kmh",
        "tyre_temp_celsius",
        "battery_pct",
        F.col("gap_to_leader_seconds").alias("gap_to_leader_sec"),
        "drs_active",
    )


def conform_laps(decoded: DataFrame) -> DataFrame:
    """Valid laps shaped as the lap telemetry table (``decode_lap_frames(..., keep_value=True)``)."""
    return shape_lap_rows(decoded.filter(lap_is_valid()))


def rejected_laps(decoded: DataFrame) -> DataFrame:
    return decoded.filter(~lap_is_valid()).select("partition", "offset", "value_text", lap_failures().alias("reasons"))


def strip_outer_whitespace(c: Column) -> Column:
    """Remove leading and trailing spaces, tabs, carriage returns and newlines."""
    return F.regexp_replace(c, r"\A[ \t\r\n]+|[ \t\r\n]+\z", "")


def commentary_is_valid(time: str = "timestamp") -> Column:
    """Whether the commentary table accepts a row whose time is in the column ``time``."""
    has_text = F.length(strip_outer_whitespace(F.col("commentary_text"))) > 0
    return F.coalesce(F.col(time).isNotNull() & has_text & is_uuid(F.col("event_id")), F.lit(False))


def commentary_failures() -> Column:
    """Sorted names of the commentary table's rules that a row fails."""
    has_text = F.coalesce(F.length(strip_outer_whitespace(F.col("commentary_text"))) > 0, F.lit(False))
    rules = {"bad_event_id": ~is_uuid(F.col("event_id")), "no_text": ~has_text, "null_time": F.col("timestamp").isNull()}
    return F.array_compact(F.array(*(F.when(failed, F.lit(name)) for name, failed in rules.items())))


def conform_commentary(rows: DataFrame) -> DataFrame:
    """Commentary rows the table accepts, with outer white space stripped and defaults filled."""
    text = strip_outer_whitespace(F.col("commentary_text"))
    return rows.filter(commentary_is_valid()).select(
        "timestamp",
        "event_id",
        text.alias("commentary_text"),
        F.col("latency_ms").cast("int").alias("latency_ms"),
        F.coalesce(F.col("model_name"), F.lit(DEFAULT_MODEL_NAME)).alias("model_name"),
        F.coalesce(F.col("rag_docs_used").cast("smallint"), F.lit(DEFAULT_RAG_DOCS_USED).cast("smallint")).alias(
            "rag_docs_used"
        ),
    )


def encode_serve_events(decoded: DataFrame) -> DataFrame:
    """Keyed JSON messages (``key, value`` as UTF-8 bytes) ready for a topic.

    Rows without an event id cannot be keyed and are left out.
    """
    keyed = decoded.filter(F.col("event_id").isNotNull())
    return keyed.select(
        F.col("event_id").cast("binary").alias("key"),
        serve_event_json().cast("binary").alias("value"),
    )
