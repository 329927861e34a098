"""Archiving raw topics as streams: valid events to a day-partitioned table, refused frames to quarantine.

Each micro-batch writes its rows under (day, batch_id) with dynamic partition
overwrite, so a retried batch replaces its own files, and the query's
checkpoint makes a restart continue after the last committed batch. Frames
read twice (the same topic, partition and offset, e.g. a replayed file) are
dropped by Spark's streaming deduplication. It remembers every frame, as frames
may come any time late; the RocksDB state store keeps that off the heap, within
a fixed amount of memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.operators.conform import (
    lap_failures,
    lap_is_valid,
    serve_failures,
    serve_is_valid,
    shape_lap_rows,
    shape_serve_rows,
)
from courtside.operators.decode import decode_lap_frames, decode_serve_frames
from courtside.sources.sinks import layout_by_day, read_written
from courtside.sources.topics import FRAME_SCHEMA
from courtside.streaming.state_store import start_with_state

FRAME_ID = ["topic", "partition", "offset"]


class ArchiveSinks:
    """``foreachBatch`` handler: valid rows by day, refused frames with reasons, both keyed by batch."""

    def __init__(self, location: str, kind: str):
        self.location = location
        self.kind = kind

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            if batch.isEmpty():
                return
            if self.kind == "serve":
                valid = shape_serve_rows(batch.filter(serve_is_valid()))
                refused = batch.filter(~serve_is_valid()).select(
                    "partition", "offset", "value_text", serve_failures().alias("reasons")
                )
                sort_by = ["player", "match_id", "time"]
            else:
                valid = shape_lap_rows(batch.filter(lap_is_valid()))
                refused = batch.filter(~lap_is_valid()).select(
                    "partition", "offset", "value_text", lap_failures().alias("reasons")
                )
                sort_by = ["driver", "time", "race_id", "lap"]
            stamped = layout_by_day(valid, "time", sort_by).withColumn("batch_id", F.lit(batch_id).cast("long"))
            (
                stamped.write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("day", "batch_id")
                .parquet(f"{self.location}/events")
            )
            (
                refused.withColumn("batch_id", F.lit(batch_id).cast("long"))
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("batch_id")
                .parquet(f"{self.location}/quarantine")
            )
        finally:
            batch.unpersist()


def start_archive_stream(frames: DataFrame, location: str, checkpoint: str, kind: str = "serve",
                         trigger: dict | None = None):
    """Start archiving a streaming frame DataFrame (``kind`` is ``serve`` or ``lap``)."""
    once = frames.dropDuplicates(FRAME_ID)
    decode = decode_serve_frames(once, keep_point_score=True, keep_value=True) if kind == "serve" else (
        decode_lap_frames(once, keep_value=True)
    )
    writer = (
        decode.writeStream.outputMode("append")
        .queryName(f"{kind}_archive")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(ArchiveSinks(location, kind))
    )
    return start_with_state(writer.trigger(**(trigger or {"processingTime": "2 seconds"})), frames.sparkSession)


def archived_rows(spark, location: str, kind: str = "serve") -> DataFrame:
    """The archive's stored rows without its layout columns; none before the first valid frame."""
    frames = spark.createDataFrame([], FRAME_SCHEMA)
    rows = shape_serve_rows(decode_serve_frames(frames, keep_point_score=True)) if kind == "serve" else shape_lap_rows(decode_lap_frames(frames))
    return read_written(spark, f"{location}/events", rows.schema)
