"""Jobs over the tennis topic: decoding, window statistics, rankings and validation.

Each job takes a session and the folder holding the stored tables, and
returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.operators import conform, leaderboard, running, significance, stats
from courtside.operators.archive import archived_serves, match_replay as replay_match, quarantined_serves
from courtside.plans.common import busiest, serve_events
from courtside.session import new_location
from courtside.sources.sinks import read_written, write_time_partitioned

def decode_serve_frames(spark: SparkSession, tables: str) -> DataFrame:
    """Every tennis frame as a typed serve event with its partition and offset."""
    return serve_events(spark, tables)


def serve_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Sliding 2-minute serve statistics per player and match over the whole topic."""
    return stats.serve_stats(serve_events(spark, tables))


def momentum_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Time-decayed momentum per sliding window, player and match."""
    return stats.momentum_scores(serve_events(spark, tables))


def serve_stats_with_momentum(spark: SparkSession, tables: str) -> DataFrame:
    """The full stored stats row (figures and momentum) per window, player and match."""
    return stats.serve_stats_with_momentum(serve_events(spark, tables))


def momentum_swings(spark: SparkSession, tables: str) -> DataFrame:
    """Windows where a player's momentum moved by 0.5 or more since their previous window."""
    return stats.momentum_swings(stats.momentum_scores(serve_events(spark, tables)))


def significant_serves(spark: SparkSession, tables: str) -> DataFrame:
    """Notable aces: milestone counts or at least 210 km/h."""
    return significance.significant_serves(serve_events(spark, tables))


def double_faults(spark: SparkSession, tables: str) -> DataFrame:
    """Faults on second serves."""
    return significance.double_faults(serve_events(spark, tables))


def set_wins(spark: SparkSession, tables: str) -> DataFrame:
    """Set-ending events."""
    return significance.set_wins(serve_events(spark, tables))


def retrieval_queries(spark: SparkSession, tables: str) -> DataFrame:
    """Knowledge search text for each notable ace."""
    return significance.retrieval_queries(significance.significant_serves(serve_events(spark, tables)))


def running_ace_count(spark: SparkSession, tables: str) -> DataFrame:
    """Each server's running ace count within the match, per event."""
    return running.running_ace_count(serve_events(spark, tables))


def rolling_serve_speed(spark: SparkSession, tables: str) -> DataFrame:
    """Mean speed over each server's last ten serves in the match, per serve."""
    return running.rolling_serve_speed(serve_events(spark, tables))


def ace_leaderboard(spark: SparkSession, tables: str) -> DataFrame:
    """Players ranked by aces per tournament."""
    return leaderboard.ace_leaderboard(serve_events(spark, tables))


def compare_players(spark: SparkSession, tables: str) -> DataFrame:
    """Each player's match totals beside the opponent's."""
    return leaderboard.compare_players(serve_events(spark, tables))


def encode_serve_events(spark: SparkSession, tables: str) -> DataFrame:
    """Decoded serves re-encoded as keyed JSON messages."""
    return conform.encode_serve_events(serve_events(spark, tables))


def conform_serves(spark: SparkSession, tables: str) -> DataFrame:
    """Serve frames that satisfy the raw event table's rules, in its shape."""
    return conform.conform_serves(serve_events(spark, tables, keep_point_score=True, keep_value=True))


def rejected_serves(spark: SparkSession, tables: str) -> DataFrame:
    """Serve frames the raw event table refuses, with every reason."""
    return conform.rejected_serves(serve_events(spark, tables, keep_point_score=True, keep_value=True))


def serve_archive(spark: SparkSession, tables: str) -> DataFrame:
    """Archive valid frames to a day-partitioned raw event table and refused ones to a quarantine.

    Returns the stored raw event rows, read back from the written table.
    """
    decoded = serve_events(spark, tables, keep_point_score=True, keep_value=True)
    location = new_location(spark, "tennis_events")
    events = archived_serves(decoded)
    write_time_partitioned(events, f"{location}/events", "time", ["player", "match_id", "time"])
    quarantine = quarantined_serves(decoded).withColumn("quarantined_at", F.current_timestamp())
    quarantine.write.mode("overwrite").parquet(f"{location}/quarantine")
    return read_written(spark, f"{location}/events", events.schema)


def match_replay(spark: SparkSession, tables: str) -> DataFrame:
    """The busiest match's archived events in play order."""
    archived = archived_serves(serve_events(spark, tables, keep_point_score=True, keep_value=True), keep_frame=True)
    return replay_match(archived, busiest(archived, "match_id"))


def serve_stats_backfill(spark: SparkSession, tables: str, batch: int = 1) -> DataFrame:
    """Rebuild the stats table from the whole topic, stamped with one batch id.

    Writes the table partitioned by UTC day of window_start (replacing only the
    recomputed days) and returns the rows read back.
    """
    rows = stats.serve_stats_with_momentum(serve_events(spark, tables)).withColumn(
        "batch_id", F.lit(batch).cast("long")
    )
    location = new_location(spark, "stats_backfill")
    write_time_partitioned(rows, location, "window_start", ["player", "window_start"])
    return read_written(spark, location, rows.schema)
