"""Platform health from service heartbeats, and API request counters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from courtside.operators.revisions import floor_to_seconds

HEARTBEAT_COLUMNS = ["component", "time", "status", "message_count", "notes"]


def heartbeat_failures() -> Column:
    """Names of the columns that the health table needs and a heartbeat lacks, as ``null_<column>``."""
    return F.array_compact(F.array(*(F.when(F.col(c).isNull(), F.lit(f"null_{c}")) for c in ("component", "status", "time"))))


def latest_health(heartbeats: DataFrame) -> DataFrame:
    """The newest heartbeat per component (ties: higher count, then lower status, then lower notes).

    A grouped pick with partial aggregation: each task keeps one candidate per
    component before the shuffle, however many beats a component sends.
    """
    # Smallest key wins: newest time, a count before none, higher count, lower
    # status, missing notes before notes, lower notes.
    key = F.struct(
        -F.unix_micros(F.col("time")),
        F.col("message_count").isNull(),
        -F.col("message_count"),
        F.col("status"),
        F.col("notes").isNotNull(),
        F.col("notes"),
    )
    picked = heartbeats.groupBy("component").agg(
        F.min_by(F.struct("time", "status", "message_count", "notes"), key).alias("h")
    )
    return picked.select("component", "h.time", "h.status", "h.message_count", "h.notes")


def health_rollup(latest: DataFrame) -> DataFrame:
    """Overall health: healthy when every status other than ``unknown`` is exactly ``healthy``.

    One global aggregate row; no components (or only unknown ones) is healthy.
    """
    bad = F.count_if((F.col("status") != F.lit("unknown")) & (F.col("status") != F.lit("healthy")))
    return latest.agg(
        F.when(bad > 0, F.lit("degraded")).otherwise(F.lit("healthy")).alias("overall"),
        F.map_from_entries(
            F.coalesce(
                F.collect_list(F.struct("component", "status")),
                F.array().cast("array<struct<component:string,status:string>>"),
            )
        ).alias("components"),
    )


def health_severity(latest: DataFrame) -> DataFrame:
    """Panel colour per component: green for exactly healthy, amber for exactly degraded, else red."""
    severity = (
        F.when(F.col("status") == F.lit("healthy"), F.lit("green"))
        .when(F.col("status") == F.lit("degraded"), F.lit("amber"))
        .otherwise(F.lit("red"))
    )
    return latest.select("component", "status", severity.alias("severity"))


def health_history(heartbeats: DataFrame) -> DataFrame:
    """Per component and hour, the heartbeats in each status and their share of all in that hour."""
    beats = heartbeats.groupBy("component", floor_to_seconds(F.col("time"), 3600).alias("hour"), "status").agg(
        F.count(F.lit(1)).alias("beats")
    )
    # Rows are statuses by now, so a component's hour is small however often it beats.
    every = F.sum("beats").over(Window.partitionBy("component", "hour"))
    return beats.withColumn("share", F.col("beats") / every)


def request_counts(requests: DataFrame) -> DataFrame:
    """Requests per (method, route); socket connections are the ``/ws/live`` rows."""
    return requests.groupBy("method", "endpoint").agg(F.count(F.lit(1)).alias("requests"))
