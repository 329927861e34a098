"""Player rankings and head-to-head match figures."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from courtside.operators.stats import first_serve_pct


def ace_leaderboard(events: DataFrame) -> DataFrame:
    """Players ranked by aces within each tournament; ties share a rank and the next is skipped."""
    aces = events.filter(
        (F.col("outcome") == F.lit("ace")) & F.col("tournament").isNotNull() & F.col("player").isNotNull()
    )
    counts = aces.groupBy("tournament", "player").agg(F.count(F.lit(1)).alias("aces"))
    # One row per (tournament, player): the per-tournament window holds players, not events.
    w = Window.partitionBy("tournament").orderBy(F.col("aces").desc())
    return counts.select("tournament", "player", "aces", F.rank().over(w).cast("int").alias("rank"))


def _side_figures(on_side: Column) -> list[Column]:
    speed = F.when(on_side, F.col("speed_kmh"))
    return [
        F.count_if(on_side).alias("n"),
        F.count_if(on_side & (F.col("outcome") == F.lit("ace"))).alias("aces"),
        F.avg(speed).alias("speed_mean"),
        F.count_if(on_side & (F.col("is_first_serve") == F.lit("true"))).alias("first"),
    ]


def _figures(prefix: str) -> Column:
    n, aces = F.col(f"{prefix}.n"), F.col(f"{prefix}.aces")
    return F.struct(
        n.alias("total_serves"),
        aces.alias("aces"),
        F.col(f"{prefix}.speed_mean").alias("avg_serve_speed"),
        first_serve_pct(F.col(f"{prefix}.first"), n).alias("first_serve_pct"),
    )


def compare_players(events: DataFrame) -> DataFrame:
    """Each player's match totals beside the opponent's totals in the same match.

    Both sides of a pairing are aggregated in one pass keyed by the unordered
    pair, so no self-join of the aggregates (and no second shuffle) is needed.
    """
    rows = events.filter(F.col("match_id").isNotNull() & F.col("player").isNotNull() & F.col("opponent").isNotNull())
    low = F.least("player", "opponent")
    high = F.greatest("player", "opponent")
    keyed = rows.select("*", low.alias("lo"), high.alias("hi"))
    side_lo = F.col("player") == F.col("lo")
    side_hi = F.col("player") == F.col("hi")
    agg = keyed.groupBy("match_id", "lo", "hi").agg(
        F.struct(*_side_figures(side_lo)).alias("a"), F.struct(*_side_figures(side_hi)).alias("b")
    )
    sides = agg.select(
        "match_id",
        F.explode(
            F.array(
                F.struct(
                    F.col("lo").alias("player"),
                    F.col("hi").alias("opponent"),
                    (F.col("a.n") > 0).alias("present"),
                    _figures("a").alias("own"),
                    F.when(F.col("b.n") > 0, _figures("b")).alias("other"),
                ),
                F.struct(
                    F.col("hi").alias("player"),
                    F.col("lo").alias("opponent"),
                    ((F.col("b.n") > 0) & (F.col("lo") != F.col("hi"))).alias("present"),
                    _figures("b").alias("own"),
                    F.when(F.col("a.n") > 0, _figures("a")).alias("other"),
                ),
            )
        ).alias("s"),
    ).filter(F.col("s.present"))
    return sides.select(
        "match_id",
        F.col("s.player").alias("player"),
        F.col("s.opponent").alias("opponent"),
        F.col("s.own.total_serves").alias("total_serves"),
        F.col("s.own.aces").alias("aces"),
        F.col("s.own.avg_serve_speed").alias("avg_serve_speed"),
        F.col("s.own.first_serve_pct").alias("first_serve_pct"),
        F.col("s.other.total_serves").alias("opponent_total_serves"),
        F.col("s.other.aces").alias("opponent_aces"),
        F.col("s.other.avg_serve_speed").alias("opponent_avg_serve_speed"),
        F.col("s.other.first_serve_pct").alias("opponent_first_serve_pct"),
    )


def compare_drivers(laps: DataFrame) -> DataFrame:
    """Each driver's lap figures in a race beside those of the driver who got furthest.

    ``laps`` are valid laps with ``partition`` and ``offset``; of several
    deliveries of one lap the first counts. Drivers level on laps are placed by
    who got there first, then by name.
    """
    lap = F.struct("race_id", "driver", "lap", "lap_time_seconds", "time")
    once = laps.groupBy("event_id").agg(F.min_by(lap, F.struct("partition", "offset")).alias("l")).select("l.*")
    own = once.groupBy("race_id", "driver").agg(
        F.max("lap").alias("last_lap"),
        F.avg("lap_time_seconds").alias("mean_lap_seconds"),
        F.min("lap_time_seconds").alias("best_lap_seconds"),
        F.min(F.struct(-F.col("lap").cast("long"), "time")).alias("reached"),
    )
    leaders = own.groupBy("race_id").agg(
        F.min_by(
            F.struct("driver", "last_lap", "mean_lap_seconds", "best_lap_seconds"), F.struct("reached", "driver")
        ).alias("first")
    )
    return own.join(leaders, "race_id").select(
        "race_id",
        "driver",
        "last_lap",
        "mean_lap_seconds",
        "best_lap_seconds",
        F.col("first.driver").alias("leader"),
        F.col("first.last_lap").alias("leader_last_lap"),
        F.col("first.mean_lap_seconds").alias("leader_mean_lap_seconds"),
        F.col("first.best_lap_seconds").alias("leader_best_lap_seconds"),
    )


def lap_chart(laps: DataFrame) -> DataFrame:
    """Each driver's position, gap to the leader and places gained at the end of each lap of a race.

    A lap ends at its earliest time, so redelivered laps change nothing. Laps
    are made one row per driver first; a window then holds no more rows than a
    lap has drivers, or a driver has laps in a race.
    """
    finished = laps.groupBy("race_id", "lap", "driver").agg(F.min("time").alias("finished"))
    on_lap, of_driver = Window.partitionBy("race_id", "lap"), Window.partitionBy("race_id", "driver").orderBy("lap")
    behind = F.unix_micros("finished") - F.min(F.unix_micros("finished")).over(on_lap)
    placed = finished.withColumn("position", F.rank().over(on_lap.orderBy("finished")).cast("long")).withColumn("gap_seconds", behind / F.lit(1e6))
    follows = F.lag(F.col("lap").cast("long")).over(of_driver) == F.col("lap").cast("long") - 1
    return placed.withColumn("places_gained", F.when(follows, F.lag("position").over(of_driver) - F.col("position")))
