"""Reading and writing event topics.

With broker addresses, topics are read and written through Spark's Kafka
source and sink. Without a broker (replays, backfills, tests), a topic is a
folder of Parquet files holding the broker's frame columns (``key, value,
topic, partition, offset, timestamp, timestampType``); a file stream over it
behaves like the topic, so many files or bytes per micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

FRAME_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# Producer settings for publishing: wait for all replicas, retry, batch briefly, compress.
PRODUCER_OPTIONS = {
    "kafka.acks": "all",
    "kafka.retries": "3",
    "kafka.linger.ms": "10",
    "kafka.compression.type": "gzip",
}


def read_topic(
    spark: SparkSession,
    topic: str | None = None,
    brokers: str | None = None,
    path: str | None = None,
    file_glob: str | None = None,
    starting_offsets: str = "latest",
    fail_on_data_loss: bool = False,
    max_offsets_per_trigger: int | None = None,
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int | None = None,
) -> DataFrame:
    """A streaming DataFrame of frames from a broker topic or from a folder of frame files."""
    if brokers:
        reader = (
            spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", brokers)
            .option("subscribe", topic)
            .option("startingOffsets", starting_offsets)
            .option("failOnDataLoss", str(fail_on_data_loss).lower())
        )
        if max_offsets_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
        return reader.load()
    if path is None:
        raise ValueError("read_topic needs brokers or a folder of frame files")
    reader = spark.readStream.schema(FRAME_SCHEMA).format("parquet")
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    return reader.load(path)


def write_topic(messages: DataFrame, topic: str, brokers: str, checkpoint: str | None = None):
    """Publish ``key, value`` messages; a streaming input returns the started query."""
    frames = messages.select("key", "value")
    if messages.isStreaming:
        writer = frames.writeStream.format("kafka").option("kafka.bootstrap.servers", brokers).option("topic", topic)
        for key, value in PRODUCER_OPTIONS.items():
            writer = writer.option(key, value)
        return writer.option("checkpointLocation", checkpoint).start()
    writer = frames.write.format("kafka").option("kafka.bootstrap.servers", brokers).option("topic", topic)
    for key, value in PRODUCER_OPTIONS.items():
        writer = writer.option(key, value)
    writer.save()
    return None


class FolderTopic:
    """``foreachBatch`` handler that publishes ``key, value`` messages to a topic kept as a folder of frames.

    A batch appears as a whole, in a folder of its own. After a failure the
    query repeats its unfinished batch, which then replaces what there is of it.
    """

    def __init__(self, topic: str, location: str):
        self.topic, self.location = topic, location

    def __call__(self, messages: DataFrame, batch_id: int) -> None:
        row = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
        frames = messages.select(
            "key", "value", F.lit(self.topic).alias("topic"), F.spark_partition_id().alias("partition"),
            (F.lit(batch_id << 33) + row).alias("offset"), F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType"),
            F.lit(batch_id).cast("long").alias("batch_id"),
        )
        frames.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(self.location)


def publish(messages: DataFrame, topic: str, location: str, checkpoint: str, trigger: dict | None = None):
    """Start publishing a stream of ``key, value`` messages to a folder topic, which ``read_topic`` reads."""
    writer = messages.writeStream.option("checkpointLocation", checkpoint).foreachBatch(FolderTopic(topic, location))
    return writer.trigger(**(trigger or {"processingTime": "2 seconds"})).start()


def frames_at(spark: SparkSession, path: str) -> DataFrame:
    """A stored topic dump read in batch, frame columns only."""
    return spark.read.schema(FRAME_SCHEMA).parquet(path).select(*[F.col(f.name) for f in FRAME_SCHEMA.fields])
