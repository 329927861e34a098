"""Commentary feed reads and notification payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from courtside.functions.events import iso_utc
from courtside.operators.percentiles import exact_percentiles, join_groups
from courtside.operators.revisions import latest_snapshot
from courtside.session import cut_lineage

COMMENTARY_CHANNEL = "commentary_channel"


def feed_order() -> list:
    """Newest first; ties by event id, text, then higher latency (missing last)."""
    return [
        F.col("timestamp").desc(),
        F.col("event_id").asc(),
        F.col("commentary_text").asc(),
        F.col("latency_ms").desc_nulls_last(),
    ]


def latest_commentary(commentary: DataFrame, limit: int = 10) -> DataFrame:
    """The newest ``limit`` commentary lines, numbered from 1 (duplicates stay)."""
    top = commentary.orderBy(*feed_order()).limit(limit)
    return top.select(
        F.row_number().over(Window.orderBy(*feed_order())).cast("int").alias("position"),
        "timestamp",
        "event_id",
        "commentary_text",
        "latency_ms",
    )


def live_update(revisions: DataFrame, commentary: DataFrame, as_of, lines: int = 3) -> DataFrame:
    """The live push payload in one row: snapshot, newest commentary lines, server time.

    The snapshot (at most one row) and the newest lines (at most ``lines``) are
    stacked and folded by one global aggregate, so the row exists even when
    either table is empty.
    """
    stats_type = "struct<avg_serve_speed:double,ace_count:int,first_serve_pct:double,player:string,updated_at:string>"
    item_type = "struct<position:int,text:string,timestamp:string>"
    snap = latest_snapshot(revisions).select(
        F.struct("avg_serve_speed", "ace_count", "first_serve_pct", "player", "updated_at").alias("stats"),
        F.lit(None).cast(item_type).alias("item"),
    )
    newest = latest_commentary(commentary, lines).select(
        F.lit(None).cast(stats_type).alias("stats"),
        F.struct(
            F.col("position"), F.col("commentary_text").alias("text"), iso_utc(F.col("timestamp")).alias("timestamp")
        ).alias("item"),
    )
    folded = snap.unionByName(newest).agg(
        F.first("stats", ignorenulls=True).alias("stats"),
        F.sort_array(F.collect_list("item")).alias("items"),
    )
    return folded.select(
        F.lit("update").alias("type"),
        "stats",
        F.transform("items", lambda item: F.struct(item["text"].alias("text"), item["timestamp"].alias("timestamp"))).alias(
            "commentary"
        ),
        iso_utc(F.lit(as_of).cast("timestamp")).alias("server_time"),
    )


def commentary_notifications(commentary: DataFrame, events: DataFrame) -> DataFrame:
    """A commentary-channel payload per stored line, naming the player of the event it describes.

    The player comes from the first frame (lowest partition, offset) carrying
    the line's event id. Frames are first reduced to one row per event id, so
    the join stays one-to-one however often a message was redelivered.
    """
    # Only frames whose event has commentary matter: a semi-join against the
    # (much smaller) log's event ids runs before the grouping, not after it.
    described = commentary.select("event_id").filter(F.col("event_id").isNotNull()).distinct()
    first_frame = (
        events.join(described, "event_id", "left_semi")
        .groupBy("event_id")
        .agg(F.min_by(F.col("player"), F.struct("partition", "offset")).alias("player"))
    )
    joined = commentary.join(first_frame, "event_id", "left")
    return joined.select(
        "event_id",
        F.lit(COMMENTARY_CHANNEL).alias("channel"),
        F.lit("commentary").alias("type"),
        F.col("commentary_text").alias("text"),
        "player",
        iso_utc(F.col("timestamp")).alias("timestamp"),
    )


def commentary_latency(commentary: DataFrame, events: DataFrame) -> DataFrame:
    """Per day and model: sentences, those with a delay, and median and 95th percentile of delay and generation time.

    The delay runs from the serve to the stored sentence, in milliseconds. Of
    several frames of an event, the first by partition and offset counts; a
    sentence without any has no delay.
    """
    served = events.where("event_id IS NOT NULL AND timestamp IS NOT NULL").groupBy("event_id").agg(F.min_by("timestamp", F.struct("partition", "offset")).alias("served"))
    delay = (F.unix_micros("timestamp") - F.unix_micros("served")) / 1000
    # Both tables are dealt out by event, so that neither is sent whole to every task, and joined once for all figures.
    joined = commentary.join(served.hint("merge"), "event_id", "left")
    rows = cut_lineage(joined.select(F.to_date("timestamp").alias("day"), "model_name", delay.alias("delay_ms"), "latency_ms"))
    keys = ["day", "model_name"]
    report = rows.groupBy(*keys).agg(F.count("*").alias("sentences"), F.count("delay_ms").alias("timed"))
    for value in ("delay_ms", "latency_ms"):
        report = join_groups(report, exact_percentiles(rows, keys, value, {f"median_{value}": 50, f"p95_{value}": 95}), keys)
    return report
