"""Which serve events deserve commentary, and the search text for each.

All rules are plain column predicates, so they run inside whole-stage code
generation, push no Python into the scan and work unchanged on a stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Running ace counts that count as milestones (a finite set: 30 is not one).
ACE_MILESTONES = (5, 10, 15, 20, 25)
# Aces at or above this speed (km/h) are notable whatever the count.
MIN_ACE_SPEED = 210.0

SIGNIFICANT_COLUMNS = [
    "partition",
    "offset",
    "event_id",
    "timestamp",
    "match_id",
    "tournament",
    "player",
    "opponent",
    "outcome",
    "ace_count",
    "speed_kmh",
]


def is_significant(milestones=ACE_MILESTONES, min_speed: float = MIN_ACE_SPEED) -> Column:
    """An ace whose sender count is a milestone, or whose speed (null as 0) reaches ``min_speed``."""
    is_ace = F.col("outcome") == F.lit("ace")
    milestone = F.col("ace_count").isin(list(milestones))
    fast = F.coalesce(F.col("speed_kmh"), F.lit(0.0)) >= F.lit(float(min_speed))
    return F.coalesce(is_ace & (milestone | fast), F.lit(False))


def significant_serves(events: DataFrame, milestones=ACE_MILESTONES, min_speed: float = MIN_ACE_SPEED) -> DataFrame:
    """Notable aces, one row per qualifying frame (repeated frames included)."""
    return events.filter(is_significant(milestones, min_speed)).select(*SIGNIFICANT_COLUMNS)


def double_faults(events: DataFrame) -> DataFrame:
    """Faults on a second serve: anything but the exact text ``true`` counts as a second serve."""
    second = F.coalesce(F.col("is_first_serve") != F.lit("true"), F.lit(True))
    return events.filter((F.col("outcome") == F.lit("fault")) & second).select(
        "partition", "offset", "event_id", "timestamp", "match_id", "player", "opponent", "speed_kmh", "is_first_serve"
    )


def set_wins(events: DataFrame) -> DataFrame:
    """Set-ending events."""
    return events.filter(F.col("event_type") == F.lit("set_end")).select(
        "partition", "offset", "event_id", "timestamp", "match_id", "player", "opponent", "set"
    )


def retrieval_query(player: Column, outcome: Column, ace_count: Column, tournament: Column) -> Column:
    """The knowledge search text: six space-joined slots, a null leaving its slot empty."""

    def slot(c: Column) -> Column:
        return F.coalesce(c.cast("string"), F.lit(""))

    return F.concat_ws(
        " ",
        slot(player),
        slot(outcome),
        F.lit("ace"),
        slot(ace_count),
        slot(tournament),
        F.lit("serve record history"),
    )


def retrieval_queries(significant: DataFrame) -> DataFrame:
    """Search text for each notable ace."""
    return significant.select(
        "partition",
        "offset",
        "event_id",
        retrieval_query(F.col("player"), F.col("outcome"), F.col("ace_count"), F.col("tournament")).alias(
            "query_text"
        ),
    )
