"""Where streams with state keep it, and in how many parts.

The state of a long topic outgrows the heap, so it is kept in RocksDB, within a
fixed amount of memory. Each part of it is opened and committed in every
micro-batch, which takes a fixed time however little it holds: there is the same
small number for each core, not one for each partition of a large batch shuffle.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from courtside.session import session_settings

_ROCKSDB = "spark.sql.streaming.stateStore.rocksdb"
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_ROCKSDB}.boundedMemoryUsage": "true",
    # A commit writes what changed; whole copies are made between micro-batches.
    f"{_ROCKSDB}.changelogCheckpointing.enabled": "true",
    # Keeping count of the rows would take a lookup for each write.
    f"{_ROCKSDB}.trackTotalNumberOfRows": "false",
}
PARTITIONS = "spark.sql.shuffle.partitions"
#: Parts of the state where there are fewer cores, so that a cluster which grows later can use them.
LEAST_PARTS = 16


def start_with_state(writer: DataStreamWriter, spark: SparkSession, more: dict[str, str] | None = None) -> StreamingQuery:
    """Start a query with these settings (and ``more``), and leave the session's own as they are."""
    cores = spark.sparkContext.defaultParallelism
    # A whole number for each core, so that none waits while others work on the last parts.
    parts = min(int(spark.conf.get(PARTITIONS)), -(-LEAST_PARTS // cores) * cores)
    with session_settings(spark, {**STATE_STORE, PARTITIONS: str(parts), **(more or {})}):
        return writer.start()  # the query keeps the settings that it started with
