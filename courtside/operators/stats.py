"""Sliding-window serve statistics and momentum.

One definition serves batch and streaming: the same DataFrame transform runs
over a stored table (a backfill) or over a streaming DataFrame (the live job),
where a watermark bounds the state kept for open windows.

Windows are epoch-aligned and half-open: with the defaults an event at ``t``
lies in every 2-minute window whose start is a multiple of 30 seconds with
``start <= t < start + 2 minutes``, so in exactly four windows. Spark expands
each event into its windows and aggregates partially before the shuffle, so
the exchange carries one row per (window, player, match) and task, and the
hot match spreads over many windows instead of one key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

WINDOW = "2 minutes"
SLIDE = "30 seconds"
WATERMARK = "30 seconds"
HALF_LIFE_SECONDS = 30.0

# Outcome scores for momentum: a won point pushes it up, a lost one down.
POSITIVE_OUTCOMES = ["ace", "winner"]
NEGATIVE_OUTCOMES = ["fault", "error"]

STATS_KEY = ["window_start", "player", "match_id"]


def with_windows(events: DataFrame, time_col: str = "timestamp", window: str = WINDOW, slide: str = SLIDE) -> DataFrame:
    """Expand each timed event into the sliding windows that contain it, as a ``_w`` struct.

    Aggregations group on ``_w`` itself: it carries the event-time watermark of
    ``time_col``, so on a stream Spark drops rows for closed windows and
    evicts their state. Rows without a time belong to no window.
    """
    timed = events.filter(F.col(time_col).isNotNull())
    return timed.select("*", F.window(F.col(time_col), window, slide).alias("_w"))


def _flat_window() -> list[Column]:
    return [F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end")]


def first_serve_pct(first_serves: Column, total_serves: Column) -> Column:
    """first / total * 100 in double, in that order, rounded half-up to one decimal."""
    return F.round(F.try_divide(first_serves.cast("double"), total_serves.cast("double")) * F.lit(100.0), 1)


def _serve_measures() -> list[Column]:
    return [
        F.avg("speed_kmh").alias("avg_serve_speed"),
        F.count_if(F.col("outcome") == "ace").alias("ace_count"),
        F.count(F.lit(1)).alias("total_serves"),
        F.count_if(F.col("is_first_serve") == "true").alias("first_serves"),
    ]


def _momentum_parts(time_col: str, half_life_seconds: float) -> list[Column]:
    score = (
        F.when(F.col("outcome").isin(POSITIVE_OUTCOMES), F.lit(1.0))
        .when(F.col("outcome").isin(NEGATIVE_OUTCOMES), F.lit(-1.0))
        .otherwise(F.lit(0.0))
    )
    age_seconds = (F.unix_micros(F.col("_w.end")) - F.unix_micros(F.col(time_col))).cast("double") / F.lit(1e6)
    weight = F.pow(F.lit(0.5), age_seconds / F.lit(half_life_seconds))
    return [F.sum(weight * score).alias("_ws"), F.sum(weight).alias("_wt")]


def serve_stats(
    events: DataFrame,
    window: str = WINDOW,
    slide: str = SLIDE,
    watermark: str | None = None,
    time_col: str = "timestamp",
) -> DataFrame:
    """Per (window_start, player, match_id): mean speed, aces, serves, first serves and their share.

    Every row counts, whatever its event type, and repeated frames count again.
    ``watermark`` is for streaming input: it lets Spark drop the state of
    windows that closed more than the given delay before the newest event.
    """
    if watermark:
        events = events.withWatermark(time_col, watermark)
    windowed = with_windows(events, time_col, window, slide)
    stats = windowed.groupBy("_w", "player", "match_id").agg(*_serve_measures())
    return stats.select(
        *_flat_window(),
        "player",
        "match_id",
        "avg_serve_speed",
        "ace_count",
        "total_serves",
        "first_serves",
        first_serve_pct(F.col("first_serves"), F.col("total_serves")).alias("first_serve_pct"),
    )


def momentum_scores(
    events: DataFrame,
    window: str = WINDOW,
    slide: str = SLIDE,
    half_life_seconds: float = HALF_LIFE_SECONDS,
    time_col: str = "timestamp",
) -> DataFrame:
    """Per window, player and match: time-decayed mean of point outcomes, in [-1, 1].

    Aces and winners score +1, faults and errors -1, anything else 0. A row's
    weight halves for every ``half_life_seconds`` between its time and the
    window end, so the latest points dominate.
    """
    windowed = with_windows(events, time_col, window, slide)
    agg = windowed.groupBy("_w", "player", "match_id").agg(*_momentum_parts(time_col, half_life_seconds))
    return agg.select(*_flat_window(), "player", "match_id", (F.col("_ws") / F.col("_wt")).alias("momentum_score"))


def serve_stats_with_momentum(
    events: DataFrame,
    window: str = WINDOW,
    slide: str = SLIDE,
    half_life_seconds: float = HALF_LIFE_SECONDS,
    watermark: str | None = None,
    time_col: str = "timestamp",
) -> DataFrame:
    """The stored stats row: serve figures and momentum from one aggregation pass.

    Counts are INT, as in the stats table.
    """
    if watermark:
        events = events.withWatermark(time_col, watermark)
    windowed = with_windows(events, time_col, window, slide)
    agg = windowed.groupBy("_w", "player", "match_id").agg(
        *_serve_measures(), *_momentum_parts(time_col, half_life_seconds)
    )
    return agg.select(
        *_flat_window(),
        "player",
        "match_id",
        "avg_serve_speed",
        F.col("ace_count").cast("int").alias("ace_count"),
        F.col("total_serves").cast("int").alias("total_serves"),
        F.col("first_serves").cast("int").alias("first_serves"),
        first_serve_pct(F.col("first_serves"), F.col("total_serves")).alias("first_serve_pct"),
        (F.col("_ws") / F.col("_wt")).alias("momentum_score"),
    )


def momentum_swings(momentum: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Windows whose momentum moved by at least ``threshold`` since the player's previous window.

    The number of windows per (player, match) is bounded by the match's duration
    over the slide, not by the event rate, so the per-key window stays small.
    """
    keyed = momentum.filter(F.col("player").isNotNull() & F.col("match_id").isNotNull())
    w = Window.partitionBy("player", "match_id").orderBy("window_start")
    with_prev = keyed.select(
        "window_start",
        "player",
        "match_id",
        "momentum_score",
        F.lag("momentum_score").over(w).alias("previous_momentum"),
    )
    changed = with_prev.filter(F.col("previous_momentum").isNotNull()).withColumn(
        "change", F.col("momentum_score") - F.col("previous_momentum")
    )
    return changed.filter(F.abs(F.col("change")) >= F.lit(threshold))
