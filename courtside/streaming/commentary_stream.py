"""The commentary job on the live tennis topic.

Its own streaming query, with its own checkpoint, selects notable aces from
every frame (no watermark, nothing dropped) and hands each micro-batch to a
handler: by default it stores the selected events, keyed by batch so a retried
batch replaces its rows. ``CommentaryHandler`` additionally retrieves context,
prompts the model and stores and announces the sentences.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.functions.events import iso_utc
from courtside.operators.commentary import COMMENTARY_CHANNEL
from courtside.operators.conform import commentary_is_valid, conform_commentary
from courtside.operators.decode import decode_serve_frames
from courtside.operators.retrieval import build_prompts, context_for_queries, embed_documents, generate_text
from courtside.operators.significance import SIGNIFICANT_COLUMNS, is_significant, retrieval_query
from courtside.session import cut_lineage


def significant_stream(frames: DataFrame) -> DataFrame:
    """Notable aces selected from a (streaming) frame DataFrame, decoded fields kept."""
    return decode_serve_frames(frames).filter(is_significant())


def _write_batch(df: DataFrame, location: str, batch_id: int) -> None:
    (
        df.withColumn("batch_id", F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(location)
    )


class SelectedEvents:
    """Stores each batch's selected events, then passes them on to ``then`` (if given)."""

    def __init__(self, location: str, then: Callable[[DataFrame, int], None] | None = None):
        self.location = location
        self.then = then

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            if batch.isEmpty():
                return
            _write_batch(batch.select(*SIGNIFICANT_COLUMNS), self.location, batch_id)
            if self.then is not None:
                self.then(batch, batch_id)
        finally:
            batch.unpersist()


class CommentaryHandler:
    """Per batch of notable aces: context, prompt, model sentence; then store and announce.

    The corpus vectors are built once, when the handler is made, and kept in
    the shared checkpoint folder; each batch only embeds its own search texts.
    Generated rows are persisted before the two writes, so the model runs once per batch.
    """

    def __init__(self, docs: DataFrame, generator_factory, model_name: str, commentary_location: str,
                 notification_location: str):
        self.docs = docs.select("doc_id", "text")
        self.vectors = cut_lineage(embed_documents(self.docs))
        self.generator_factory = generator_factory
        self.model_name = model_name
        self.commentary_location = commentary_location
        self.notification_location = notification_location

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        with_query = batch.withColumn(
            "query_text", retrieval_query(F.col("player"), F.col("outcome"), F.col("ace_count"), F.col("tournament"))
        )
        with_context = context_for_queries(with_query, self.docs, doc_vectors=self.vectors).withColumn(
            "rag_docs_used", F.size("doc_ids").cast("smallint")
        )
        prompts = build_prompts(with_context, keep=("rag_docs_used", "player"))
        generated = generate_text(
            prompts, self.generator_factory, self.model_name, keep=("event_id", "rag_docs_used", "player")
        ).withColumn("written_at", F.current_timestamp())
        generated.persist()
        try:
            rows = generated.select(
                F.col("written_at").alias("timestamp"),
                "event_id",
                "commentary_text",
                "latency_ms",
                "model_name",
                "rag_docs_used",
            )
            _write_batch(conform_commentary(rows), self.commentary_location, batch_id)
            payload = F.to_json(
                F.struct(
                    F.lit("commentary").alias("type"),
                    F.col("commentary_text").alias("text"),
                    F.col("player"),
                    iso_utc(F.col("written_at")).alias("timestamp"),
                ),
                {"ignoreNullFields": "false"},
            )
            # Only stored sentences are announced.
            notices = generated.filter(commentary_is_valid("written_at")).select(F.lit(COMMENTARY_CHANNEL).alias("channel"), payload.alias("payload"))
            _write_batch(notices, self.notification_location, batch_id)
        finally:
            generated.unpersist()


def start_significant_stream(frames: DataFrame, handler, checkpoint: str, trigger: dict | None = None,
                             query_name: str = "significant_serves_stream"):
    """Start the commentary front over streaming frames with its own checkpoint."""
    writer = (
        significant_stream(frames)
        .writeStream.outputMode("append")
        .queryName(query_name)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(handler)
    )
    return writer.trigger(**(trigger or {"processingTime": "2 seconds"})).start()
