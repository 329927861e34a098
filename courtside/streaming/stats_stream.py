"""The live stats job: tennis frames in, sliding-window serve statistics out.

Each micro-batch's changed windows (update mode) go, in this order, to:

1. the stats table, in the columns that history, compaction and snapshots read,
   partitioned by (day, batch_id) and written with dynamic partition
   overwrite, so a retried batch replaces its own rows instead of adding more;
2. the publication log: the snapshot of the newest window seen so far (never
   an older one) on channel ``latest_stats``, and one ``stats_updated``
   notice, written together in one commit per batch so no notice is visible
   before its snapshot.

Empty batches write nothing. The batch is persisted while it feeds the three
sinks, so the stateful aggregation runs once per batch. The query has its own
checkpoint; a restart resumes from it without losing or repeating input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtside.operators.decode import decode_serve_frames
from courtside.operators.revisions import STATS_COLUMNS, snapshot_shape
from courtside.operators.stats import SLIDE, WATERMARK, WINDOW, serve_stats_with_momentum
from courtside.sources.sinks import layout_by_day, read_written
from courtside.sources.topics import FRAME_SCHEMA
from courtside.streaming.state_store import start_with_state

# A micro-batch without input only clears closed windows from the state and emits nothing: the next one with input does it.
NO_EMPTY_BATCHES = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}

STATS_CHANNEL = "stats_updated"
SNAPSHOT_CHANNEL = "latest_stats"

_CANDIDATE = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("player", T.StringType()),
        T.StructField("match_id", T.StringType()),
        T.StructField("avg_serve_speed", T.DoubleType()),
        T.StructField("ace_count", T.LongType()),
        T.StructField("first_serve_pct", T.DoubleType()),
    ]
)

_PUBLICATION = T.StructType([T.StructField("channel", T.StringType()), T.StructField("payload", T.StringType()), T.StructField("batch_id", T.LongType())])

# The serve figures of a window.
STREAM_STATS_COLUMNS = [
    "window_start",
    "window_end",
    "player",
    "match_id",
    "avg_serve_speed",
    "ace_count",
    "total_serves",
    "first_serves",
    "first_serve_pct",
]


def stream_stats_frame(frames: DataFrame, window: str = WINDOW, slide: str = SLIDE, watermark: str = WATERMARK) -> DataFrame:
    """Decoded frames aggregated into sliding windows with a watermark (streaming or batch input)."""
    return serve_stats_with_momentum(decode_serve_frames(frames), window, slide, watermark=watermark)


def _newer(a: Row | None, b: Row | None) -> Row | None:
    """The snapshot row with the newer window (ties to lower player, then match); ``b`` where both show the same one."""
    if a is None:
        return b
    if b is None:
        return a
    if a["window_start"] != b["window_start"]:
        return a if a["window_start"] > b["window_start"] else b
    return a if _name_key(a) < _name_key(b) else b


def _name_key(row: Row) -> tuple:
    """Ascending (player, match_id) with nulls first, as Spark orders them."""
    return tuple((row[c] is not None, row[c] or "") for c in ("player", "match_id"))


class StatsSinks:
    """``foreachBatch`` handler writing stats rows, then the snapshot and notice, for each batch."""

    def __init__(self, stats_location: str, publication_location: str):
        self.stats_location = stats_location
        self.publication_location = publication_location
        self._last: Row | None = None
        self._loaded = False

    def _previous_snapshot(self, spark: SparkSession, batch_id: int) -> Row | None:
        """The snapshot kept in memory; after a restart, the newest published one before this batch."""
        if not self._loaded:
            self._loaded = True
            stored = read_written(spark, self.publication_location, _PUBLICATION)
            latest = (
                stored.filter((F.col("channel") == SNAPSHOT_CHANNEL) & (F.col("batch_id") < batch_id))
                .orderBy(F.col("batch_id").desc())
                .limit(1)
                .select(F.from_json("payload", _CANDIDATE).alias("s"))
                .select("s.*")
                .collect()
            )
            self._last = latest[0] if latest else None
        return self._last

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.withColumn("batch_id", F.lit(batch_id).cast("long")).select(*STATS_COLUMNS)
        # Cached first, so the stateful batch runs once for all sinks.
        rows.persist()
        try:
            # The batch's snapshot candidate (Spark's top-N); none means an empty batch.
            candidate = (
                rows.orderBy(F.col("window_start").desc(), F.col("player").asc(), F.col("match_id").asc())
                .limit(1)
                .select(*[f.name for f in _CANDIDATE.fields])
                .collect()
            )
            if not candidate:
                return
            (
                layout_by_day(rows, "window_start", ["player", "match_id"])
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("day", "batch_id")
                .parquet(self.stats_location)
            )
            best = _newer(self._previous_snapshot(spark, batch_id), candidate[0])
            self._last = best
            values = [tuple(best[f.name] for f in _CANDIDATE.fields)]
            snapshot = spark.createDataFrame(values, _CANDIDATE)
            shaped = snapshot.select(F.to_json(F.struct(*snapshot_shape(), "window_start")).alias("payload"))
            published = shaped.select(F.lit(SNAPSHOT_CHANNEL).alias("channel"), "payload").unionByName(
                spark.range(1).select(F.lit(STATS_CHANNEL).alias("channel"), F.lit("1").alias("payload"))
            )
            (
                published.withColumn("batch_id", F.lit(batch_id).cast("long"))
                .coalesce(1)
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("batch_id")
                .parquet(self.publication_location)
            )
        finally:
            rows.unpersist()


def start_stats_stream(
    frames: DataFrame,
    location: str,
    checkpoint: str,
    trigger: dict | None = None,
    query_name: str = "serve_stats_stream",
):
    """Start the stats job over a streaming frame DataFrame; sinks live under ``location``.

    ``trigger`` defaults to a 2-second processing-time trigger; pass
    ``{"availableNow": True}`` to drain what is there and stop.
    """
    sinks = StatsSinks(f"{location}/stats", f"{location}/published")
    stats = stream_stats_frame(frames)
    writer = (
        stats.writeStream.outputMode("update")
        .queryName(query_name)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(sinks)
    )
    writer = writer.trigger(**(trigger or {"processingTime": "2 seconds"}))
    return start_with_state(writer, frames.sparkSession, NO_EMPTY_BATCHES)


def _stored_stats(spark: SparkSession, location: str) -> DataFrame:
    """The job's stats table; no rows before its first batch."""
    rows = stream_stats_frame(spark.createDataFrame([], FRAME_SCHEMA)).withColumn("batch_id", F.lit(0).cast("long"))
    return read_written(spark, f"{location}/stats", rows.select(*STATS_COLUMNS).schema)


def emitted_windows(spark: SparkSession, location: str) -> DataFrame:
    """For each window ever emitted by the job, its last emitted revision."""
    stored = _stored_stats(spark, location)
    last = stored.groupBy("window_start", "player", "match_id").agg(
        F.max_by(F.struct(*[F.col(c) for c in STREAM_STATS_COLUMNS]), F.col("batch_id")).alias("r")
    )
    counts = ("ace_count", "total_serves", "first_serves")
    return last.select(
        *[F.col(f"r.{c}").cast("long").alias(c) if c in counts else F.col(f"r.{c}") for c in STREAM_STATS_COLUMNS]
    )


def stored_revisions(spark: SparkSession, location: str) -> DataFrame:
    """The job's stats table: every stored revision of the windows that have a player and a match."""
    stored = _stored_stats(spark, location)
    return stored.where("player is not null and match_id is not null")


def read_snapshot(spark: SparkSession, location: str) -> DataFrame:
    """The newest published snapshot of a stats job (no row before its first batch)."""
    published = read_written(spark, f"{location}/published", _PUBLICATION).filter(F.col("channel") == SNAPSHOT_CHANNEL)
    newest = published.orderBy(F.col("batch_id").desc()).limit(1)
    shaped = T.StructType(
        [
            T.StructField("avg_serve_speed", T.DoubleType()),
            T.StructField("ace_count", T.IntegerType()),
            T.StructField("first_serve_pct", T.DoubleType()),
            T.StructField("player", T.StringType()),
            T.StructField("match_id", T.StringType()),
            T.StructField("updated_at", T.StringType()),
        ]
    )
    return newest.select("batch_id", F.from_json("payload", shaped).alias("s")).select("batch_id", "s.*")
