"""Streaming jobs run over the stored topic dumps.

Each job reads a stored topic as a file stream (the same frame columns a
broker delivers), runs its streaming query with its own checkpoint under the
shared folder until the input is drained, and returns what its sinks hold.
Against a live broker the same functions in ``courtside.streaming`` run with
``read_topic(brokers=...)`` and a processing-time trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.functions.events import serve_event_json
from courtside.functions.models import TemplateGenerator, template_generator
from courtside.operators.archive import archived_serves
from courtside.operators.conform import COMMENTARY_SCHEMA
from courtside.operators.decode import decode_lap_frames, decode_serve_frames
from courtside.operators.revisions import stored_history
from courtside.operators.significance import SIGNIFICANT_COLUMNS
from courtside.plans.common import load, serve_events
from courtside.session import new_location, prepare, session_settings
from courtside.sources.sinks import read_written
from courtside.sources.tables import KNOWLEDGE_DOCS, LAP_FRAMES, SERVE_FRAMES, is_lopsided, table_path
from courtside.sources.topics import FRAME_SCHEMA, publish, read_topic
from courtside.streaming.archive_stream import archived_rows, start_archive_stream
from courtside.streaming.commentary_stream import CommentaryHandler, SelectedEvents, significant_stream, start_significant_stream
from courtside.streaming.replay import replay, write_replay_archive
from courtside.streaming.running_state import stream_lap_numbers, stream_running_aces
from courtside.streaming.state_store import start_with_state
from courtside.streaming.stats_stream import emitted_windows, start_stats_stream, stored_revisions

AI_EVENTS_TOPIC = "ai-events"
DRAIN = {"availableNow": True}
#: Size of a micro-batch when a stored topic is drained. Each one costs a fixed time for its state and its commits.
BATCH_BYTES = 1 << 30
#: Decoding frames takes much longer than reading them, so small pieces of the topic share it out evenly.
#: A file stream takes this setting from the session for as long as it runs.
SMALL_SPLITS = {"spark.sql.files.maxPartitionBytes": "16m"}


def _topic_dump(spark: SparkSession, tables: str, name: str) -> DataFrame:
    prepare(spark)
    # As a pattern the path may name one file as well as a folder of files.
    return read_topic(spark, path=table_path(tables, name) + "*", max_bytes_per_trigger=BATCH_BYTES)


def _shared_out(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """The stored topic as a stream, its frames dealt out over all cores where its files would leave some idle."""
    frames = _topic_dump(spark, tables, name)
    if not is_lopsided(load(spark, tables, name)):
        return frames
    # By key, as dealing rows out in turn would sort them first.
    return frames.repartition(spark.sparkContext.defaultParallelism, "partition", "offset")


def _drained_stats(spark: SparkSession, tables: str, name: str) -> str:
    """Run the stats job over the whole tennis topic; returns the folder of its sinks."""
    location = new_location(spark, name)
    with session_settings(spark, SMALL_SPLITS):
        frames = _shared_out(spark, tables, SERVE_FRAMES)
        start_stats_stream(frames, f"{location}/out", f"{location}/checkpoint", DRAIN, name).awaitTermination()
    return f"{location}/out"


def serve_stats_stream(spark: SparkSession, tables: str) -> DataFrame:
    """The live stats job over the tennis topic: last emitted revision of every window."""
    return emitted_windows(spark, _drained_stats(spark, tables, "serve_stats_stream"))


def chart_history_stream(spark: SparkSession, tables: str) -> DataFrame:
    """The live chart: the stats job's stored table, read back as five-second history."""
    return stored_history(stored_revisions(spark, _drained_stats(spark, tables, "chart_history_stream")))


def _archive(spark: SparkSession, tables: str, topic: str, kind: str) -> DataFrame:
    location = new_location(spark, f"{kind}_archive_stream")
    frames = _topic_dump(spark, tables, topic)
    start_archive_stream(frames, f"{location}/out", f"{location}/checkpoint", kind, DRAIN).awaitTermination()
    return archived_rows(spark, f"{location}/out", kind)


def serve_archive_stream(spark: SparkSession, tables: str) -> DataFrame:
    """The raw tennis event table as a stream keeps it: every valid frame once, however late it comes."""
    return _archive(spark, tables, SERVE_FRAMES, "serve")


def lap_ingest_stream(spark: SparkSession, tables: str) -> DataFrame:
    """The lap table as a stream keeps it: every valid frame once, however late it comes."""
    return _archive(spark, tables, LAP_FRAMES, "lap")


def significant_serves_stream(spark: SparkSession, tables: str) -> DataFrame:
    """The commentary job's front: notable aces selected continuously, stored per batch."""
    location = new_location(spark, "significant_serves_stream")
    handler = SelectedEvents(f"{location}/selected")
    with session_settings(spark, SMALL_SPLITS):
        frames = _shared_out(spark, tables, SERVE_FRAMES)
        start_significant_stream(frames, handler, f"{location}/checkpoint", DRAIN).awaitTermination()
    return read_written(spark, f"{location}/selected", significant_stream(frames).select(*SIGNIFICANT_COLUMNS).schema)


def significant_event_routing(spark: SparkSession, tables: str) -> DataFrame:
    """Notable aces published to the commentary topic as keyed JSON messages, one per frame; returns the topic's messages."""
    location = new_location(spark, "significant_event_routing")
    notable = significant_stream(_topic_dump(spark, tables, SERVE_FRAMES)).dropDuplicates(["partition", "offset"])
    messages = notable.select(F.col("event_id").cast("binary").alias("key"), serve_event_json().cast("binary").alias("value"))
    publish(messages, AI_EVENTS_TOPIC, f"{location}/topic", f"{location}/checkpoint", DRAIN).awaitTermination()
    return read_written(spark, f"{location}/topic", FRAME_SCHEMA).select("topic", "key", "value")


def replay_as_stream(spark: SparkSession, tables: str, match: str | None = None) -> DataFrame:
    """Archived matches, or one of them, replayed as a stream in play order; returns what the stream delivered."""
    archived = archived_serves(serve_events(spark, tables, keep_point_score=True, keep_value=True), keep_frame=True)
    location = new_location(spark, "replay_as_stream")
    columns = write_replay_archive(archived, f"{location}/archive", match)
    return _drain_to_parquet(replay(spark, f"{location}/archive", columns), location)


def commentary_stream(spark: SparkSession, tables: str) -> DataFrame:
    """The commentary job: notable aces get context and a sentence, stored and announced."""
    location = new_location(spark, "commentary_stream")
    docs = load(spark, tables, KNOWLEDGE_DOCS).select("doc_id", "text")
    writer = CommentaryHandler(
        docs, template_generator, TemplateGenerator.name, f"{location}/commentary", f"{location}/notifications"
    )
    handler = SelectedEvents(f"{location}/selected", then=writer)
    query = start_significant_stream(
        _topic_dump(spark, tables, SERVE_FRAMES), handler, f"{location}/checkpoint", DRAIN
    )
    query.awaitTermination()
    return read_written(spark, f"{location}/commentary", COMMENTARY_SCHEMA)


def _drain_to_parquet(df: DataFrame, location: str) -> DataFrame:
    spark = df.sparkSession
    writer = (
        df.writeStream.outputMode("append")
        .format("parquet")
        .option("path", f"{location}/out")
        .option("checkpointLocation", f"{location}/checkpoint")
        .trigger(availableNow=True)
    )
    start_with_state(writer, spark).awaitTermination()
    return read_written(spark, f"{location}/out", df.schema)


def running_ace_count_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Running per-match ace counts kept in keyed state on the tennis stream."""
    events = decode_serve_frames(_topic_dump(spark, tables, SERVE_FRAMES))
    return _drain_to_parquet(stream_running_aces(events), new_location(spark, "running_ace_count_stream"))


def lap_numbers_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Per-driver lap numbers kept in keyed state on the telemetry stream."""
    laps = decode_lap_frames(_topic_dump(spark, tables, LAP_FRAMES))
    return _drain_to_parquet(stream_lap_numbers(laps), new_location(spark, "lap_numbers_stream"))
